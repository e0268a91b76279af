"""Main content extraction for web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged node by node. Node importance is the entropy of its content and
presentation across pages: templates repeat, while articles vary. Rotating ads and user comments
also vary, so link text and elements marked up as boilerplate get zero weight. Each page is then
pruned to the important nodes of its highest-weight branch.

The tree is a DataFrame with one row per node, built by aggregation, so no task has to hold an
entire host in memory.
"""

from functools import partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwork.llm.batches import Batches, map_batches, values
from tillwork.llm.frames import store, text_or_empty, utf8_bytes
from tillwork.llm.page_outline import FURNITURE, PageOutline, short_hash
from tillwork.llm.pruning import TEMPLATE_PAGES, compute_keep_mask
from tillwork.llm.urls import url_host
from tillwork.plans.joins import broadcast_if_small

# Weight of content entropy in a node's importance; presentation entropy makes up the rest.
CONTENT_WEIGHT = 0.9

_STRUCTURE_FIELDS = ("parent", "look", "role")
_COUNT_FIELDS = ("elements", "chars", "link_chars")
_NODE_FIELDS = ("key", *_STRUCTURE_FIELDS, "style", *_COUNT_FIELDS)
_FEATURE_FIELDS = ("key", "hash", "chars")
_OUTLINE_SCHEMA = pa.schema(
    [
        ("layout", pa.int64()),
        ("version", pa.int64()),
        ("nodes", pa.list_(pa.struct([(name, pa.int64()) for name in _NODE_FIELDS]))),
        (
            "features",
            pa.list_(pa.struct([(name, pa.int64()) for name in _FEATURE_FIELDS])),
        ),
        ("blocks", pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))),
    ]
)
_DIGITS = b"0123456789"


def _feature_hash(text: str) -> int:
    """Hash a text block, ignoring digits if they make up less than half of its bytes.

    This keeps dates and counters from making a template line look unique.
    """
    encoded = text.encode()
    non_digits = encoded.translate(None, _DIGITS)
    return short_hash(non_digits if 2 * len(non_digits) > len(encoded) else encoded)


def _content_version_bit(page: PageOutline, features: list[tuple]) -> int:
    """Return a single-bit mask shared by pages that differ only in boilerplate and links."""
    content_keys = {
        n.key for n in page.nodes if n.role != FURNITURE and n.chars > 2 * n.link_chars
    }
    return (
        1
        << sum(text_hash for key, text_hash, _ in features if key in content_keys) % 63
    )


def _build_outline(host: str, html: bytes) -> tuple:
    page = PageOutline(host, html.decode(errors="replace"))
    nodes = list(map(attrgetter(*_NODE_FIELDS), page.nodes))
    features = [
        (page.nodes[node].key, _feature_hash(text), len(text))
        for node, text in page.blocks
    ]
    layout_hash = short_hash(repr([(n.key, n.role) for n in page.nodes]))
    return (
        layout_hash,
        _content_version_bit(page, features),
        nodes,
        features,
        page.blocks,
    )


def _parse_pages(batches: Batches) -> Batches:
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(max_chunksize=256):
            pages = map(_build_outline, values(batch["host"]), values(batch["html"]))
            outlines = pa.RecordBatch.from_struct_array(
                pa.array(pages, pa.struct(_OUTLINE_SCHEMA))
            )
            yield outlines.append_column("id", batch["id"])


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the ``importance`` (0 to 1), page count and per-page averages for each node ``key``.

    Entropy uses the number of pages containing the node as its log base, and is 1 for a single
    page. ``is_fixed`` flags nodes with zero content entropy across several distinct pages.
    """
    version_mask = F.bit_or("version").alias("version")
    style_stats = (
        outlines.select("version", F.inline("nodes"))
        .groupBy("key", "style")
        .agg(
            version_mask,
            F.count("*").alias("pages"),
            *(F.sum(c).alias(c) for c in _COUNT_FIELDS),
        )
        .groupBy("key")
        .agg(
            version_mask,
            *(F.sum(name).alias(name) for name in ("pages", *_COUNT_FIELDS)),
            (F.sum(F.col("pages") * F.log("pages")) / F.sum("pages")).alias(
                "style_repeats"
            ),
        )
    )
    content_stats = (
        outlines.select(F.inline(F.array_distinct("features")))
        .groupBy("key", "hash")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("key")
        .agg(
            (F.sum(F.col("chars") * F.log("pages")) / F.sum("chars")).alias(
                "content_repeats"
            ),
            F.min("pages").alias("rarest"),
        )
    )

    def entropy(repeats_col: str) -> Column:
        return 1 - F.coalesce(F.try_divide(repeats_col, F.log("pages")), F.lit(0))

    content_entropy = entropy("content_repeats")
    style_entropy = entropy("style_repeats")
    weighted_entropy = (
        CONTENT_WEIGHT * content_entropy + (1 - CONTENT_WEIGHT) * style_entropy
    )
    non_link_ratio = F.greatest(1 - F.try_divide("link_chars", "chars"), F.lit(0))
    # The lower bound keeps text length and link density relevant when all of a host's pages are
    # duplicates. Rounding removes floating-point differences caused by summation order.
    importance = F.round(F.greatest(weighted_entropy, F.lit(0.01)) * non_link_ratio, 6)
    is_fixed = (F.col("rarest") >= F.col("pages")) & (
        F.bit_count("version") >= TEMPLATE_PAGES
    )
    return style_stats.join(content_stats, "key", "left").select(
        "key",
        "pages",
        *((F.col(name) / F.col("pages")).alias(name) for name in ("elements", "chars")),
        non_link_ratio.alias("unlinked"),
        importance.alias("importance"),
        is_fixed.eqNullSafe(True).alias("is_fixed"),
    )


def _prune_layouts(threshold: float, batches: Batches) -> Batches:
    for batch in batches:
        masks = [
            compute_keep_mask(nodes, threshold) for nodes in values(batch["nodes"])
        ]
        yield batch.select(["layout"]).append_column(
            "kept", pa.array(masks, pa.list_(pa.bool_()))
        )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.25,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the ID, URL and main ``text`` of each page, with one text block per line.

    A node is pruned if its importance is at most ``threshold`` times that of the page's
    highest-weight node. Character references are decoded, whitespace within a block is collapsed,
    and ``<br>`` ends a block. Malformed HTML is parsed leniently, with no length or depth limit.

    Null or empty HTML and template-only pages produce empty text. Pages without a host are treated
    as one site. If a host has a single page, or only duplicates of it, scoring relies on markup and
    text length. Duplicate rows are preserved and IDs may be null. Other columns are ignored, and
    empty input produces empty output.
    """
    raw_pages = pages.select(
        F.struct(id_col, url_col).alias("id"),
        url_host(text_or_empty(url_col)).alias("host"),
        utf8_bytes(html_col).alias("html"),
    )
    schema = StructType([*from_arrow_schema(_OUTLINE_SCHEMA), raw_pages.schema["id"]])
    outlines = store(map_batches(raw_pages, _parse_pages, schema), "outlines")

    tree = store(build_site_style_tree(outlines), "style-tree")
    node = F.struct("index", *_STRUCTURE_FIELDS, *tree.drop("key").columns)
    layouts = (
        outlines.select("layout", F.posexplode("nodes").alias("index", "node"))
        .select(
            "layout",
            "index",
            "node.key",
            *(f"node.{name}" for name in _STRUCTURE_FIELDS),
        )
        .distinct()
        .join(tree, "key")
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    )
    pruned = map_batches(
        layouts, partial(_prune_layouts, threshold), "layout long, kept array<boolean>"
    )
    content_blocks = F.filter("blocks", lambda block: F.get("kept", block["node"]))
    return outlines.join(broadcast_if_small(store(pruned, "layouts")), "layout").select(
        "id.*", F.array_join(content_blocks["text"], "\n").alias("text")
    )
