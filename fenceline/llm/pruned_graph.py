"""Build and search the nearest-neighbour graph of one shard (Subramanya et al., "DiskANN", 2019).

Points and queries are processed in batches, so that each search or pruning step is a single
matrix operation. Each row of an edge matrix lists a node's out-neighbours, padded with `NO_NODE`.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

NO_NODE = -1
BATCH_SIZE = 128

_NUM_ENTRY_POINTS = 16


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build an edge matrix with up to `max_degree` pruned edges per node, plus one to the next node.

    `points` must be distinct and in random order. They are inserted in batches of increasing size.
    A greedy search of the current graph finds candidate neighbours, and those that survive pruning get a
    reverse edge. The extra edges form a ring, so every node is reachable and a search can leave any dense cluster.
    """
    edges = np.full((len(points), max_degree + max_degree // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted, min(len(points), 2 * num_inserted, num_inserted + BATCH_SIZE)
        )
        _, visited = beam_search(
            points[:num_inserted], edges, points[nodes], beam_width
        )
        edges[nodes, :max_degree] = robust_prune(
            points, nodes, visited, max_degree, alpha
        )
        _add_reverse_edges(points, edges, nodes, max_degree, alpha)
        num_inserted += len(nodes)
    overflow_nodes = np.flatnonzero((edges != NO_NODE).sum(axis=1) > max_degree)
    _prune_adjacency_lists(
        points,
        edges,
        dict(zip(overflow_nodes, edges[overflow_nodes], strict=True)),
        max_degree,
        alpha,
    )

    edges = edges[:, :max_degree]
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    return np.hstack(
        [
            edges,
            np.where(
                (edges == successors).any(axis=1, keepdims=True), NO_NODE, successors
            ),
        ]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found and all expanded nodes for each query.

    Each search starts from the first few nodes and expands the nearest unexpanded node in its beam until none remain.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    expanded = seen.copy()
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    costs = np.full((len(queries), beam_width), np.inf)
    active, visited = np.arange(len(queries)), []
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        # Squared distances, omitting the query's constant squared norm.
        candidate_costs = (
            squared_norms[candidates]
            - 2 * (points[candidates] @ queries[active, :, None])[:, :, 0]
        )
        is_seen = seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        pool = np.hstack([beam[active], np.where(is_seen, NO_NODE, candidates)])
        pool_costs = np.hstack(
            [costs[active], np.where(is_seen, np.inf, candidate_costs)]
        )
        best_indices = (
            np.arange(len(active))[:, None],
            np.argsort(pool_costs, axis=1)[:, :beam_width],
        )
        beam[active], costs[active] = pool[best_indices], pool_costs[best_indices]

        is_unexpanded = ~expanded[active[:, None], beam[active]]
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = beam[active, is_unexpanded[has_unexpanded].argmax(axis=1)]
        expanded[active, nearest] = True
        visited.append(np.full(len(queries), NO_NODE, np.int32))
        visited[-1][active] = nearest
        candidates = edges[nearest]
    return beam, np.stack(visited, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `max_degree` diverse neighbours for each node from its row of `candidates`.

    Candidates are selected nearest first. A candidate is dropped if a selected neighbour is `alpha`
    times closer to it than the node is. If the neighbour is closer by a smaller factor, the candidate is
    deferred until all others are selected, so nearby candidates cannot displace long-range edges.
    """
    offsets = points[candidates] - points[nodes, None]
    sq_distances = np.einsum("ijk,ijk->ij", offsets, offsets)
    rows = np.arange(len(nodes))
    neighbours = np.full((len(nodes), max_degree), NO_NODE, np.int32)
    is_remaining = candidates != NO_NODE
    is_occluded = np.zeros(candidates.shape, bool)
    for slot in range(max_degree):
        preferred = is_remaining & ~is_occluded
        eligible = np.where(
            preferred.any(axis=1, keepdims=True), preferred, is_remaining
        )
        selected = np.where(eligible, sq_distances, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, selected], candidates[rows, selected], NO_NODE
        )
        sq_distances_to_selected = (
            sq_distances
            + sq_distances[rows, selected, None]
            - 2 * (offsets @ offsets[rows, selected, :, None])[:, :, 0]
        )
        is_occluded |= sq_distances_to_selected <= sq_distances
        is_remaining &= alpha**2 * sq_distances_to_selected > sq_distances
        is_remaining[rows, selected] = False
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    max_degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for `nodes`. An adjacency list is pruned only when it exceeds its capacity."""
    sources_by_target = defaultdict(list)
    overflow_lists = {}
    for node, targets in zip(nodes.tolist(), edges[nodes].tolist(), strict=True):
        for target in targets:
            sources_by_target[target].append(node)
    sources_by_target.pop(NO_NODE, None)
    out_degrees = (edges != NO_NODE).sum(axis=1).tolist()
    for target, sources in sources_by_target.items():
        if out_degrees[target] + len(sources) <= edges.shape[1]:
            edges[target, out_degrees[target] : out_degrees[target] + len(sources)] = (
                sources
            )
        else:
            overflow_lists[target] = (
                edges[target, : out_degrees[target]].tolist() + sources
            )
    _prune_adjacency_lists(points, edges, overflow_lists, max_degree, alpha)


def _prune_adjacency_lists(
    points: np.ndarray,
    edges: np.ndarray,
    adjacency_lists: dict[int, Sequence[int]],
    max_degree: int,
    alpha: float,
) -> None:
    nodes = sorted(adjacency_lists, key=lambda node: len(adjacency_lists[node]))
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = np.array(nodes[start : start + BATCH_SIZE])
        candidates = np.full(
            (len(batch), len(adjacency_lists[batch[-1]])), NO_NODE, np.int32
        )
        for row, node in zip(candidates, batch, strict=True):
            row[: len(adjacency_lists[node])] = adjacency_lists[node]
        edges[batch] = NO_NODE
        edges[batch, :max_degree] = robust_prune(
            points, batch, candidates, max_degree, alpha
        )
