"""In-memory reference implementations for validating the distributed graph algorithms."""

from collections import defaultdict, deque


def _build_adjacency(edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def _breadth_first_search(sources, adjacency):
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def shortest_distances(sources, edges):
    """Return the minimum hop count from any source to each reachable node in a directed graph."""
    return _breadth_first_search(sources, _build_adjacency(edges))


def groups(nodes, edges):
    """Yield the connected components, treating edges as undirected."""
    adjacency = _build_adjacency([*edges, *((b, a) for a, b in edges)])
    unvisited = set(nodes)
    while unvisited:
        component = set(_breadth_first_search([unvisited.pop()], adjacency))
        unvisited -= component
        yield component
