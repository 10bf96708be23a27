"""Pure-Python reference graph algorithms, used to verify the distributed implementations."""

from collections import defaultdict


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def build_undirected_adjacency(edges) -> dict:
    return build_adjacency(edge for u, v in edges for edge in ((u, v), (v, u)))


def bfs_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def components(edges, nodes=()) -> list[tuple]:
    """Return (node, smallest member, size) for each node's connected component."""
    adjacency, component_by_node = build_undirected_adjacency(edges), {}
    for node in {*nodes, *adjacency}:
        if node not in component_by_node:
            members = bfs_distances(adjacency, node)
            component_by_node |= dict.fromkeys(members, (min(members), len(members)))
    return [(node, *component) for node, component in component_by_node.items()]


def find_nearest_origins(edges, origins) -> list[tuple]:
    """Return (node, nearest origin, hops) for each node reachable from an origin."""
    adjacency = build_undirected_adjacency(edges)
    nearest = {}
    for origin in origins:
        for node, hops in bfs_distances(adjacency, origin).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    return [(node, origin, hops) for node, (hops, origin) in nearest.items()]


def sinks(edges) -> list[tuple]:
    """Return (node, sink, hops) for each sink reachable from a node along directed edges."""
    adjacency = build_adjacency(
        (source, target) for source, target in edges if source != target
    )
    return [
        (node, descendant, hops)
        for node in adjacency
        for descendant, hops in bfs_distances(adjacency, node).items()
        if descendant not in adjacency
    ]


def find_cycle_components(edges) -> list[tuple]:
    """Return (node, smallest member, size) for each node in a strongly connected component of two or more nodes."""
    adjacency = build_adjacency(edges)
    reachable = {node: bfs_distances(adjacency, node) for node in adjacency}
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable.get(other, ())]
        for node in reachable
    }
    return [
        (node, min(members), len(members))
        for node, members in scc_by_node.items()
        if len(members) > 1
    ]


def page_rank(nodes, edges, iterations: int = 20) -> dict:
    adjacency, scores = build_adjacency(edges), dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in adjacency
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for node, targets in adjacency.items():
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores
