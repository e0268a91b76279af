"""Split a word budget into per-source quotas and allocate documents' words to them.

Documents with the same set of sources form a pattern. The flow network has one node per pattern
and per source, so its size doesn't depend on the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``budget`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. A source without a
    weight gets 0, and budget beyond the combined caps is left unallocated.
    """
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_quotas(
    sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    steps: int = 8,
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute how many words each pattern supplies to each of its sources, by min-cost max-flow.

    Each pass over a pattern is split into ``steps`` tiers, and a word in the k-th tier costs k. The
    cost is convex, so repetition is spread as evenly as the overlaps allow. Only tiers have a cost,
    so the shortest augmenting paths are those from the cheapest tier that still has one.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    remaining_quotas = defaultdict(int, quotas)
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    def find_augmenting_path(
        start: SourcePattern,
    ) -> list[tuple[SourcePattern, Source]]:
        """Return the forward edges of a path to an unmet quota, in reverse order.

        Each pattern after ``start`` is reached by a backward edge from the previous edge's source.
        """
        parent_pattern = {}
        parent_source = {start: None}
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in (
                source for source in pattern if source not in parent_pattern
            ):
                parent_pattern[source] = pattern
                if remaining_quotas[source]:
                    path = [(pattern, source)]
                    while path[-1][0] != start:
                        previous_source = parent_source[path[-1][0]]
                        path.append((parent_pattern[previous_source], previous_source))
                    return path
                for neighbour in patterns_by_source[source]:
                    if neighbour not in parent_source and flow[neighbour][source]:
                        parent_source[neighbour] = source
                        queue.append(neighbour)
        return []

    def push_flow(pattern: SourcePattern, supply: int) -> bool:
        while supply and (path := find_augmenting_path(pattern)):
            backward_edges = [
                (supplier, source) for (supplier, _), (_, source) in zip(path, path[1:])
            ]
            end_source = path[0][1]
            bottleneck = min(
                supply,
                remaining_quotas[end_source],
                *(flow[supplier][source] for supplier, source in backward_edges),
            )
            for edges, delta in ((path, bottleneck), (backward_edges, -bottleneck)):
                for supplier, source in edges:
                    flow[supplier][source] += delta
            remaining_quotas[end_source] -= bottleneck
            supply -= bottleneck
        return not supply

    # Once a pattern has no augmenting path it never regains one, so skip it in later tiers.
    active_patterns = list(sizes)
    for tier in range(max_repeats * steps):
        tier_supplies = (
            sizes[p] * (tier + 1) // steps - sizes[p] * tier // steps
            for p in active_patterns
        )
        active_patterns = [
            pattern
            for pattern, supply in zip(active_patterns, tier_supplies)
            if push_flow(pattern, supply)
        ]
    return flow
