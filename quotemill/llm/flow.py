"""Budget allocation across sources, and min-cost flow over their membership patterns."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]
"""The sources that a document belongs to."""


def allocate_capped_targets(
    caps: Mapping[Source, int], weights: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each target and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, 0.0)
    budget_left = Fraction(budget)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        target = min(caps[source], budget_left * positive_weights[source] / weight_left)
        budget_left = budget_left - target
        weight_left = weight_left - positive_weights[source]
        targets[source] = float(target)
    return targets


def min_cost_flow(
    sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[MembershipPattern, Counter]:
    """Return the number of words each pattern supplies to each of its sources.

    Quotas are filled as far as possible at minimum cost, where each additional pass over a pattern
    costs more per word than the previous one. Only the arcs into the patterns have a cost, so
    successive shortest paths reduces to adding the capacity of all first passes and augmenting
    until no path remains, then all second passes, and so on. This is optimal for any convex cost.
    """
    flow = {pattern: Counter() for pattern in sizes}
    demand = Counter(quotas)
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    def augment(start: MembershipPattern, capacity: int) -> int:
        """Push flow from ``start`` to a source with unmet demand, rerouting other patterns."""
        predecessors = {source: (start, None) for source in start}
        queue = deque(start)
        while queue and demand[queue[0]] <= 0:
            saturated = queue.popleft()
            for pattern in (
                pattern
                for pattern in patterns_by_source[saturated]
                if flow[pattern][saturated]
            ):
                for source in (
                    source for source in pattern if source not in predecessors
                ):
                    predecessors[source] = (pattern, saturated)
                    queue.append(source)
        if not queue:
            return 0
        source, path = queue[0], []
        while source not in start:
            pattern, previous = predecessors[source]
            path.append((pattern, previous, source))
            source = previous
        bottleneck = min(
            capacity,
            demand[queue[0]],
            *(flow[pattern][old] for pattern, old, _ in path),
        )
        for pattern, old, new in path:
            flow[pattern].update({old: -bottleneck, new: bottleneck})
        flow[start][source] += bottleneck
        demand[queue[0]] -= bottleneck
        return bottleneck

    for _ in range(max_repeats):
        for pattern, remaining in sizes.items():
            while remaining and (pushed := augment(pattern, remaining)):
                remaining -= pushed
    return flow
