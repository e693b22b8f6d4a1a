"""Plan a data mix: allocate a quota to each source and decide which documents fill it.

A pattern is the set of sources a document belongs to. Planning uses only each pattern's total size.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 32


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight
    }
    capacities = {source: Fraction(limits.get(source, 0)) for source in active_weights}
    targets = dict.fromkeys(weights, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: capacities[source] / active_weights[source]
    ):
        target = min(
            capacities[source],
            remaining_budget * active_weights[source] / remaining_weight,
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def route_quotas(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute each pattern's contribution to each source as a max flow that minimizes repetition.

    Using a pattern for ``e`` epochs costs its size times ``e`` squared, approximated in linear
    steps. Only those steps have a cost, so the cheapest augmenting path always starts with the
    lowest unsaturated step, and successive shortest paths reduces to filling the steps in order.
    """
    network = _FlowNetwork(quotas)
    patterns = list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):

        def step_capacity(size: int) -> int:
            return size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH

        patterns = [
            pattern
            for pattern in patterns
            if network.push(pattern, step_capacity(sizes[pattern]))
        ]
    routes = defaultdict(dict)
    for source, inflows in network.suppliers.items():
        for pattern, amount in inflows.items():
            if amount:
                routes[pattern][source] = amount
    return dict(routes)


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.suppliers: dict[Source, dict[Pattern, int]] = {
            s: defaultdict(int) for s in quotas
        }
        self._open = dict(quotas)

    def push(self, pattern: Pattern, amount: int) -> bool:
        """Push ``amount`` more flow from a pattern. If it does not all fit, no later push will."""
        while amount:
            if not (path := self._augmenting_path(pattern)):
                return False
            last_source = path[-1][1]
            # Each later pattern on the path frees capacity by cancelling flow to the previous source.
            reverse_edges = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                amount,
                self._open[last_source],
                *(self.suppliers[s][p] for p, s in reverse_edges),
            )
            for supplier, source in path:
                self.suppliers[source][supplier] += bottleneck
            for supplier, source in reverse_edges:
                self.suppliers[source][supplier] -= bottleneck
            self._open[last_source] -= bottleneck
            amount -= bottleneck
        return True

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward edges of a shortest path to an unfilled quota, or [] if none exists."""
        queue = deque([(start, [])])
        visited_patterns, visited_sources = {start}, set()
        while queue:
            pattern, path = queue.popleft()
            sources = [
                s for s in pattern if s in self._open and s not in visited_sources
            ]
            for source in sources:
                if self._open[source]:
                    return [*path, (pattern, source)]
            visited_sources.update(sources)
            for source in sources:
                for supplier, amount in self.suppliers[source].items():
                    if amount and supplier not in visited_patterns:
                        visited_patterns.add(supplier)
                        queue.append((supplier, [*path, (pattern, source)]))
        # Prune these sources: no later augmenting path can pass through them either.
        for source in visited_sources:
            del self._open[source]
        return []
