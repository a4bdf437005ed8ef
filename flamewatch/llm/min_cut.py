"""Minimum-cost binary labelling of a small graph's nodes, using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. An edge
    ``(u, v, capacity)`` gives the cost of separating two nodes. Each node in turn pushes its excess along
    shortest augmenting paths. Once it has no path to the sink, all nodes reachable from it are assigned to the
    source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for neighbour, capacity in residual[end].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = end
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
