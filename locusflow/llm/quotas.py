"""Small optimisation routines for data mixing: per-source targets and a flow that meets them."""

import math
from collections import deque
from collections.abc import Hashable, Mapping, Sequence

Source = Hashable


def compute_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit to the rest."""
    targets = dict.fromkeys(weights, 0.0)
    sources = sorted(
        (s for s in weights if weights[s] > 0), key=lambda s: limits[s] / weights[s]
    )
    remaining_weight = math.fsum(weights[source] for source in sources)
    for i, source in enumerate(sources):
        if total * weights[source] <= limits[source] * remaining_weight:
            return targets | {
                s: total * weights[s] / remaining_weight for s in sources[i:]
            }
        targets[source] = float(limits[source])
        total -= limits[source]
        remaining_weight -= weights[source]
    return targets


class _FlowNetwork:
    """Bipartite flow network from pools (word supply) to sources (word demand)."""

    def __init__(
        self, members: Sequence[Sequence[Source]], quotas: Mapping[Source, int]
    ):
        self.flows = [dict.fromkeys(sources, 0) for sources in members]
        self._lacking = dict(quotas)
        self._suppliers: dict[Source, dict[int, None]] = {
            source: {} for source in quotas
        }
        self._dead_ends: set[Source] = set()

    def push(self, pool: int, amount: int) -> None:
        """Push as much of ``amount`` as possible from a pool, rerouting other flow if needed."""
        while amount and (path := self._path_from(pool)):
            forward, backward = path[0::2], path[1::2]
            _, target = forward[0]
            delta = min(
                amount, self._lacking[target], *(self.flows[p][s] for p, s in backward)
            )
            for sign, arcs in ((1, forward), (-1, backward)):
                for supplier, source in arcs:
                    self.flows[supplier][source] += sign * delta
                    self._suppliers[source][supplier] = None
            self._lacking[target] -= delta
            amount -= delta

    def _path_from(self, pool: int) -> list[tuple[int, Source]]:
        """Return a shortest augmenting path to a source with unmet demand, last arc first."""
        paths = {s: [(pool, s)] for s in self.flows[pool] if s not in self._dead_ends}
        queue = deque(paths)
        while queue:
            if under_quota := [source for source in queue if self._lacking[source]]:
                return paths[max(under_quota, key=self._lacking.get)]
            source = queue.popleft()
            for supplier in self._suppliers[source]:
                for adjacent in (
                    self.flows[supplier] if self.flows[supplier][source] else ()
                ):
                    if adjacent not in paths and adjacent not in self._dead_ends:
                        paths[adjacent] = [
                            (supplier, adjacent),
                            (supplier, source),
                            *paths[source],
                        ]
                        queue.append(adjacent)
        self._dead_ends.update(paths)
        return []


def min_cost_flow(
    sizes: Sequence[int],
    members: Sequence[Sequence[Source]],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 8,
) -> list[dict[Source, int]]:
    """Return the word count each pool supplies to each of its sources in a min-cost max-flow.

    Pool ``i`` has ``sizes[i]`` words and can supply the sources in ``members[i]``. Its capacity is
    split into steps of a fraction of an epoch, and a word in the n-th step costs n. The cost is
    convex, so repetition is spread as evenly as the memberships allow.

    Only steps have a cost, so the cheapest augmenting path always starts at the lowest step that
    can still reach an unmet quota. Filling the steps in order is therefore equivalent to the
    successive shortest path algorithm.
    """
    network = _FlowNetwork(members, quotas)
    for step in range(max_epochs * steps_per_epoch):
        for pool, size in enumerate(sizes):
            capacity = (
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch
            )
            network.push(pool, capacity)
    return network.flows
