"""Builds and searches the nearest-neighbour graph of one vector shard, in batches of nodes.

Based on Subramanya et al., "DiskANN" (2019). A graph is a matrix of adjacency lists, with the node
count as the sentinel for an empty slot. Vector norms must be at most 1. Distance is one minus the
inner product, which for unit vectors is half the squared Euclidean distance.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.frames import positions_in_runs

_ENTRY_POINTS = 32
_NODE_BATCH_SIZE = 256

# A beam entry packs its distance, node and "expanded" bit, so a single sort ranks the beam.
_NO_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run a beam search and return the expanded nodes, one row per query.

    Each search keeps the `beam_width` nearest visited nodes and expands the nearest unexpanded
    one until none remain. The entry points are the medoid and nodes spaced evenly over the shard.
    """
    sentinel = len(points)
    spaced_nodes = np.linspace(0, sentinel - 1, _ENTRY_POINTS).astype(int)
    entry_points = np.union1d(spaced_nodes, [np.argmax(points @ points.mean(axis=0))])
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    active = np.arange(len(queries))
    beams = np.full((len(queries), beam_width), _NO_ENTRY)
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_indices = active[rows]
        nodes = candidates[rows, columns]
        visited[query_indices, nodes] = True
        distances = np.abs(
            1 - np.einsum("ij,ij->i", points[nodes], queries[query_indices])
        )
        new_entries = np.full(candidates.shape, _NO_ENTRY)
        new_entries[rows, columns] = (
            distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        beams = np.sort(np.hstack([beams, new_entries]), axis=1)[:, :beam_width]
        is_unexpanded = beams & 1 == 0
        is_active = is_unexpanded.any(axis=1)
        active = active[is_active]
        beams = beams[is_active]
        nearest = np.arange(len(active)), is_unexpanded[is_active].argmax(axis=1)
        current_nodes = np.full(len(queries), sentinel)
        current_nodes[active] = beams[nearest] >> 1 & _NODE_MASK
        beams[nearest] |= 1
        expanded.append(current_nodes)
        candidates = graph[current_nodes[active]]
    return np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each of `nodes` from its row of `candidates`.

    Candidates are selected nearest first. A candidate closer to a selected neighbour than to the
    node is ranked after all others, and is pruned if it is closer by a factor of `alpha`.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    is_eligible = (candidates != sentinel) & (candidates != nodes[:, None])
    is_eligible[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    candidate_points = points.take(candidates, axis=0, mode="clip")
    distances = 1 - np.einsum("ijk,ik->ij", candidate_points, points[nodes])
    inner_products = candidate_points @ candidate_points.transpose(0, 2, 1)
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    neighbours = np.full((len(nodes), degree), sentinel)
    for slot in range(degree):
        best = np.where(
            is_eligible, distances + 4.0 * (dist_to_selected <= distances), np.inf
        ).argmin(axis=1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], sentinel
        )
        is_eligible[rows, best] = False
        dist_to_selected = np.minimum(dist_to_selected, 1 - inner_products[rows, best])
        is_eligible &= alpha**2 * dist_to_selected > distances
    return neighbours


def _prune_rows(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    for start in range(0, len(nodes), _NODE_BATCH_SIZE):
        batch = nodes[start : start + _NODE_BATCH_SIZE]
        graph[batch, :degree] = robust_prune(points, batch, graph[batch], degree, alpha)
        graph[batch, degree:] = len(points)


def _add_reverse_edges(graph: np.ndarray, nodes: np.ndarray) -> None:
    """Append each of `nodes` to its neighbours' adjacency lists, where a slot is free."""
    sentinel = len(graph)
    rows, columns = np.nonzero(graph[nodes] != sentinel)
    sources = nodes[rows]
    targets = graph[nodes[rows], columns]
    new_edges = np.flatnonzero((graph[targets] != sources[:, None]).all(axis=1))
    new_edges = new_edges[np.argsort(targets[new_edges], kind="stable")]
    sources = sources[new_edges]
    targets = targets[new_edges]
    slots = (graph[targets] != sentinel).sum(axis=1) + positions_in_runs(targets)
    fits = slots < graph.shape[1]
    graph[targets[fits], slots[fits]] = sources[fits]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph of up to `degree` pruned edges per node, plus a ring to ensure reachability.

    Starting from a random graph, search for each node, prune the resulting candidates and add
    reverse edges. The first pass prunes strictly, and the second is relaxed by `alpha`.
    """
    sentinel = len(points)
    rng = np.random.default_rng(sentinel)
    # Over-allocate the adjacency lists so that they only need occasional pruning.
    prune_threshold = degree * 3 // 2
    graph = np.full((sentinel, 2 * degree), sentinel)
    offsets = 1 + rng.permutation(sentinel - 1)[: degree // 2]
    graph[:, : len(offsets)] = (np.arange(sentinel)[:, None] + offsets) % sentinel
    for pass_alpha in (1.0, alpha):
        for nodes in np.array_split(
            rng.permutation(sentinel), 1 + sentinel // _NODE_BATCH_SIZE
        ):
            expanded = beam_search(
                points, graph[:, :prune_threshold], points[nodes], beam_width
            )
            candidates = np.hstack([expanded, graph[nodes, :prune_threshold]])
            graph[nodes, :degree] = robust_prune(
                points, nodes, candidates, degree, pass_alpha
            )
            graph[nodes, degree:] = sentinel
            _add_reverse_edges(graph, nodes)
            _prune_rows(
                points,
                graph,
                np.flatnonzero(graph[:, prune_threshold] != sentinel),
                degree,
                pass_alpha,
            )
    _prune_rows(
        points, graph, np.flatnonzero(graph[:, degree] != sentinel), degree, alpha
    )
    successors = np.roll(np.arange(sentinel), -1)
    graph[:, degree] = np.where(
        (graph == successors[:, None]).any(axis=1), sentinel, successors
    )
    return graph[:, : degree + 1]
