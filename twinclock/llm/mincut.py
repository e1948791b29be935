"""Minimum-cost binary labelling of a graph, solved as a minimum s-t cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images", 1989.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes that forms the source side of a minimum cut.

    Each iteration runs a breadth-first search and pushes flow along all the shortest augmenting
    paths it finds, until the sink is unreachable in the residual graph.

    Args:
        terminal_capacities: each node's capacity from the source, or to the sink if negative.
        edges: (node, node, cost) tuples, where the cost applies if the nodes' labels differ.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    while True:
        parents = {
            node: None for node, node_excess in enumerate(excess) if node_excess > 0
        }
        queue, deficit_nodes = list(parents), []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (deficit_nodes if excess[neighbour] < 0 else queue).append(
                        neighbour
                    )
        if not deficit_nodes:
            return set(parents)
        for deficit_node in deficit_nodes:
            path, flow = [deficit_node], -excess[deficit_node]
            while flow and (parent := parents[path[-1]]) is not None:
                flow = min(flow, residual[parent][path[-1]])
                path.append(parent)
            flow = flow and min(flow, excess[path[-1]])
            excess[path[-1]] -= flow
            excess[deficit_node] += flow
            for child, parent in pairwise(path):
                residual[parent][child] -= flow
                residual[child][parent] += flow
