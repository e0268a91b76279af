"""Test corpus builders and brute-force reference implementations. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ka lo mi ne su ta ri po an el é ßu".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc item key size slice shard slot lines first block draw sources a.b".split()
)


def random_text(rng: Random, num_words: int) -> str:
    def random_word():
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        random_word() + rng.choice([""] * 8 + [",", "."]) for _ in range(num_words)
    )


def apply_random_edits(
    rng: Random, text: str, num_edits: int, alphabet: str = "abé🎁"
) -> str:
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(make_df(schema, rows)).repartition(3)


def reference_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def min_ids_by_component(ids: list, edges) -> list:
    """Return the smallest non-null id in each row's connected component."""
    roots = reference_components(len(ids), edges)
    min_ids = {}
    for root, row_id in zip(roots, ids):
        if row_id is not None:
            min_ids[root] = min(min_ids.get(root, row_id), row_id)
    return [min_ids.get(root) for root in roots]
