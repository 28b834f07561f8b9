"""Minimum-cost binary labelling, solved as a minimum cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink side.

    A positive terminal capacity is from the source to the node, and a negative one is from the
    node to the sink. Each edge is a tuple of two nodes and the cost of cutting it.

    Flow is pushed along shortest augmenting paths, one node's supply at a time. If a search cannot
    reach the sink, no later flow can leave the nodes it visited, so later searches skip them.
    """
    supply = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            queue = [start]
            end = None
            for node in queue:
                if supply[node] < 0:
                    end = node
                    break
                for neighbor, capacity in residual[node].items():
                    if (
                        capacity > 0
                        and neighbor not in predecessors
                        and not on_source_side[neighbor]
                    ):
                        predecessors[neighbor] = node
                        queue.append(neighbor)
            if end is None:
                for node in queue:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
