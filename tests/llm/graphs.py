"""Reference implementation of connected components using union-find."""


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return [int(find_root(node)) for node in range(num_nodes)]
