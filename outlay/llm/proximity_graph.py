"""Batched construction and search of one shard's proximity graph (Subramanya et al., 2019).

Edges are selected on normalized vectors, so high-norm vectors cannot dominate the neighbour lists.
Searches rank by inner product and start from the highest-norm points, which most often score best.

`edges` has one row of out-neighbours per point, padded with the point count as a sentinel.
"""

from collections.abc import Iterator

import numpy as np

_ENTRY_POINTS = 16
_POINTS_PER_BATCH = 64
_EXPANDED_PER_STEP = 8
# Points inserted together cannot select each other, so keep batches small relative to the graph.
_GROWTH = 1 / 16
_LARGEST_INT = np.iinfo(np.int32).max
# Searches run in single precision, with norms clipped to within this factor of the median.
_LENGTH_RANGE = 1e30


def order_by_norm_desc(points: np.ndarray) -> np.ndarray:
    """Return the insertion order for `build_graph`: descending norm, with ties shuffled."""
    shuffled = np.random.default_rng(0).permutation(len(points))
    return shuffled[
        np.argsort(-_norms_and_directions(points)[0][shuffled], kind="stable")
    ]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph for maximum inner product search, with up to `degree` edges per point.

    Points are inserted incrementally: a greedy search finds candidates, pruning keeps a diverse
    subset, and reverse edges are added. A node that exceeds its degree limit is pruned again. Each
    point's last edge links to the next point in descending norm order, so every point is reachable
    regardless of the data distribution.
    """
    unit_vectors = _norms_and_directions(points)[1]
    num_points = len(points)
    num_inserted = 1
    edges = np.full((num_points, degree - 1), num_points, np.int32)
    while num_inserted < num_points:
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + 1 + int(num_inserted * _GROWTH), num_points),
        )
        candidates = _batched_beam_search(
            unit_vectors,
            edges,
            _entry_points(num_inserted),
            unit_vectors[new_nodes],
            beam_width,
        )
        _choose_edges(unit_vectors, edges, new_nodes, candidates, degree // 2, alpha)
        for nodes, sources in _incoming_edges(edges, new_nodes):
            merged_edges = np.sort(np.hstack([edges[nodes], sources]), axis=1)
            edges[nodes], exceeds_degree = (
                merged_edges[:, : degree - 1],
                merged_edges[:, degree - 1] < num_points,
            )
            _choose_edges(
                unit_vectors,
                edges,
                nodes[exceeds_degree],
                merged_edges[exceeds_degree],
                degree * 3 // 4,
                alpha,
            )
        num_inserted += len(new_nodes)
    return np.column_stack([edges, np.arange(1, num_points + 1, dtype=np.int32)])


class Searcher:
    """Beam search over a proximity graph."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        norms, unit_vectors = _norms_and_directions(points)
        scales = np.clip(norms / np.median(norms), 1 / _LENGTH_RANGE, _LENGTH_RANGE)
        self._points = points
        self._edges = edges.astype(np.int32)
        self._scaled = unit_vectors * scales[:, None].astype(np.float32)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam_width` visited points per query and their exact inner products."""
        beam_width = min(beam_width, len(self._points))
        entry_points = _entry_points(len(self._points))
        candidates = _batched_beam_search(
            self._scaled,
            self._edges,
            entry_points,
            _norms_and_directions(queries)[1],
            beam_width,
        )
        exact_scores = [
            (self._points[nodes] * query).sum(axis=1)
            for nodes, query in zip(candidates, queries)
        ]
        return candidates, np.array(exact_scores)

    def beam_for(
        self, queries: np.ndarray, k: int, recall: float, beam_width: int
    ) -> int:
        """Return a width of at least `beam_width` that reaches `recall` at `k` on `queries`."""
        k = min(k, len(self._points))
        exact_top_k = np.argpartition(-(queries @ self._points.T), k - 1, axis=1)[:, :k]
        kth_score = (
            (self._points[exact_top_k] * queries[:, None])
            .sum(axis=2)
            .min(axis=1, keepdims=True)
        )
        while beam_width < len(self._points):
            hits = (self.search(queries, beam_width)[1] >= kth_score).sum(axis=1)
            if np.minimum(hits, k).mean() >= recall * k:
                break
            beam_width += 1 + beam_width // 4
        return beam_width


def _norms_and_directions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and single-precision unit vectors of non-zero points."""
    max_abs = np.abs(points).max(axis=1).astype(np.float64)
    scaled = (points / max_abs[:, None]).astype(np.float32)
    norms = np.linalg.norm(scaled, axis=1)
    return max_abs * norms, scaled / norms[:, None]


def _entry_points(num_points: int) -> np.ndarray:
    """Return the highest-norm points plus a sample spaced evenly across the norm order."""
    evenly_spaced = np.linspace(0, num_points - 1, _ENTRY_POINTS).astype(int)
    return np.union1d(np.arange(min(num_points, _ENTRY_POINTS)), evenly_spaced).astype(
        np.int32
    )


def _batched_beam_search(
    points, edges, entry_points, queries, beam_width
) -> np.ndarray:
    visited = np.empty((min(len(queries), _POINTS_PER_BATCH), len(points) + 1), bool)
    results = [
        _beam_search(points, edges, entry_points, batch, beam_width, visited)
        for batch in _split_batches(queries)
    ]
    return np.concatenate(results)


def _beam_search(
    points, edges, entry_points, queries, beam_width, visited
) -> np.ndarray:
    """Expand each query's best unexpanded nodes until its whole beam has been expanded."""
    padding = len(points)
    active = np.arange(len(queries))
    result = np.empty((len(queries), beam_width), np.int32)
    visited[:, :padding], visited[:, padding] = False, True
    beams = _beam_keys(np.full(result.shape, -np.inf, np.float32), padding) | 1
    frontier = np.tile(entry_points, (len(queries), 1))
    nodes_per_step = max(beam_width // 16, _EXPANDED_PER_STEP)
    while len(active):
        new_nodes = _visit_unseen(frontier, visited, active)
        scores = (
            points.take(new_nodes, axis=0, mode="clip") @ queries[active, :, None]
        )[:, :, 0]
        scores[new_nodes == padding] = -np.inf
        new_keys = _beam_keys(scores, new_nodes) | (new_nodes == padding)
        beams = np.sort(np.hstack([beams, new_keys]), axis=1)[:, :beam_width]

        low_bits = beams.astype(np.int32)
        nodes = low_bits >> 1
        expanded = (low_bits & 1).astype(bool)
        next_slots = np.argsort(expanded, axis=1, kind="stable")[:, :nodes_per_step]
        to_expand = (np.arange(len(active))[:, None], next_slots)
        done = expanded.all(axis=1)
        beams[to_expand] |= 1
        frontier = edges.take(nodes[to_expand], axis=0, mode="clip").reshape(
            len(active), -1
        )
        if done.any():
            result[active[done]] = nodes[done]
            active = active[~done]
            beams = beams[~done]
            frontier = frontier[~done]
    return result


def _beam_keys(scores: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack scores and nodes into integer keys that sort by descending score, then by node.

    The lowest bit is reserved for the expanded flag. Sorting packed keys is several times faster
    than sorting three parallel arrays by one of them.
    """
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & _LARGEST_INT)).astype(np.int64) << 32 | nodes << 1


def _visit_unseen(
    frontier: np.ndarray, visited: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Return a padded row of unvisited frontier nodes per active query and mark them `visited`."""
    padding = visited.shape[1] - 1
    row_offsets = active[:, None] * visited.shape[1]
    frontier = np.sort(frontier, axis=1)
    is_visited = visited.take(frontier + row_offsets)
    is_visited[:, 1:] |= frontier[:, 1:] == frontier[:, :-1]
    new_nodes = np.sort(np.maximum(frontier, is_visited * np.int32(padding)), axis=1)
    new_nodes = new_nodes[:, : np.count_nonzero(new_nodes.min(axis=0) < padding)]
    visited.ravel()[new_nodes + row_offsets] = True
    return new_nodes


def _choose_edges(points, edges, nodes, candidates, max_degree, alpha) -> None:
    """Replace each node's edges in place with its pruned candidates."""
    edges[nodes] = len(points)
    for node_batch, candidate_batch in zip(
        _split_batches(nodes), _split_batches(candidates)
    ):
        neighbours = _robust_prune(
            points, node_batch, candidate_batch, max_degree, alpha
        )
        edges[node_batch, : neighbours.shape[1]] = neighbours


def _robust_prune(points, nodes, candidates, max_degree, alpha) -> np.ndarray:
    """Select candidates nearest first, skipping any `alpha` times closer to a selected one.

    A strict pass runs before the relaxed one so that near-duplicates cannot fill the slots needed
    for long-range edges.
    """
    padding = len(points)
    deltas = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    sq_dists = np.where(
        candidates < padding, np.einsum("ncd,ncd->nc", deltas, deltas), np.inf
    )
    nearest_first = np.arange(len(nodes))[:, None], np.argsort(sq_dists, axis=1)
    candidates = candidates[nearest_first]
    deltas = deltas[nearest_first]
    sq_dists = sq_dists[nearest_first]
    # Each candidate's squared distance to another candidate, minus that to the node.
    sq_dist_diffs = sq_dists[:, :, None] - deltas @ (2 * deltas).transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    for factor in (1.0, alpha):
        occludes = (
            sq_dist_diffs <= (factor**-2 - 1) * np.nan_to_num(sq_dists)[:, None, :]
        )
        eligible = candidates < padding
        for i in range(candidates.shape[1] - 1):
            occluded = (
                occludes[:, i, i + 1 :] & (eligible[:, i] | selected[:, i])[:, None]
            )
            eligible[:, i + 1 :] &= ~occluded
        eligible &= ~selected
        selected |= eligible & (
            eligible.cumsum(axis=1) <= max_degree - selected.sum(axis=1, keepdims=True)
        )
    return np.sort(np.where(selected, candidates, padding), axis=1)[:, :max_degree]


def _incoming_edges(
    edges: np.ndarray, new_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield nodes and padded rows of their in-neighbours among `new_nodes`.

    Nodes with a high in-degree are split over several rounds.
    """
    (num_points, width), outgoing = edges.shape, edges[new_nodes]
    edges_per_round = 1 + width // 4
    order = np.argsort(outgoing, axis=None, kind="stable")[
        : (outgoing < num_points).sum()
    ]
    targets = outgoing.take(order)
    sources = new_nodes[order // width]
    rounds, columns = np.divmod(
        np.arange(len(order)) - np.searchsorted(targets, targets), edges_per_round
    )
    for round_idx in np.unique(rounds):
        in_round = rounds == round_idx
        nodes, rows = np.unique(targets[in_round], return_inverse=True)
        incoming = np.full((len(nodes), edges_per_round), num_points, np.int32)
        incoming[rows, columns[in_round]] = sources[in_round]
        yield nodes, incoming


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _POINTS_PER_BATCH]
        for start in range(0, len(rows), _POINTS_PER_BATCH)
    ]
