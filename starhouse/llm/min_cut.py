"""Minimum-cost binary labelling of a graph via a minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling of the nodes, breaking ties in favour of the fewest ``True`` labels.

    A positive unary score is the cost of labelling the node ``False``; the magnitude of a negative score is the cost
    of labelling it ``True``. These are the node's capacities from the source and to the sink, respectively. An edge
    ``(a, b, cost)`` adds ``cost`` if its endpoints have different labels.

    The maximum flow is computed with shortest augmenting paths, augmenting along every path found by each
    breadth-first search. The nodes still reachable from the source at the end form the source side of the cut.
    """
    excess = list(unary_scores)
    residual = [{} for _ in excess]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    while True:
        reachable = [node for node, amount in enumerate(excess) if amount > 0]
        parent = dict.fromkeys(reachable)
        for node in reachable:
            if excess[node] >= 0:
                for neighbour, capacity in residual[node].items():
                    if capacity and neighbour not in parent:
                        parent[neighbour] = node
                        reachable.append(neighbour)
        sinks = [node for node in reachable if excess[node] < 0]
        if not sinks:
            return [node in parent for node in range(len(excess))]
        for sink in sinks:
            path, node = [], sink
            while parent[node] is not None:
                path.append((parent[node], node))
                node = parent[node]
            flow = min(excess[node], -excess[sink], *(residual[a][b] for a, b in path))
            excess[node] -= flow
            excess[sink] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
