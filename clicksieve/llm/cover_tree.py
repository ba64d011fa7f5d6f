"""Cover tree construction and dual-tree traversal for the points within a single task.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from clicksieve.llm.batches import enumerate_members, sizes_to_offsets, batch_slices

# (left nodes, right nodes, dot products of their centres), with broadcast-compatible shapes.
NodePairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# A cheap pruning check that returns True only if no pair of the given left and right nodes can match.
BatchFilter = Callable[[np.ndarray, np.ndarray], bool]

# Dot products are computed in square tiles of this size, which fit in a CPU core's cache.
_TILE_SIZE = 256

# A standalone dot product costs about as much as this many entries of a matrix multiplication.
_MATMUL_SPEEDUP = 12

# At this depth the radius is within rounding error, so all remaining points become leaves.
_MAX_DEPTH = 48


@dataclass(frozen=True)
class CoverTree:
    """Cover tree stored as per-node arrays. Node 0 is the root, siblings are adjacent, and a leaf is its own child."""

    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    first_leaf: np.ndarray
    n_leaves: np.ndarray

    def leaves(self) -> np.ndarray:
        """Return the leaf nodes from left to right. ``first_leaf`` indexes into this order."""
        nodes = np.flatnonzero(self.n_leaves == 1)
        return nodes[np.argsort(self.first_leaf[nodes])]

    def radii(self, nodes: np.ndarray) -> np.ndarray | float:
        """Return the radii of ``nodes``, or a scalar 0.0 if they are all zero."""
        radii = self.radius[nodes]
        return radii if radii.any() else 0.0

    def over_leaves(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the leaf values in each node's subtree with ``ufunc``."""
        aggregates = values[self.first_leaf]
        internal = np.flatnonzero(self.n_leaves > 1)
        leaf_ranges = np.column_stack(
            [
                self.first_leaf[internal],
                self.first_leaf[internal] + self.n_leaves[internal],
            ]
        )
        aggregates[internal] = ufunc.reduceat(
            np.append(values, values[-1]), leaf_ranges.ravel()
        )[::2]
        return aggregates

    def widened(self, leaf_radii: np.ndarray) -> CoverTree:
        """Return a copy with the radii expanded so that each leaf represents a ball around its point."""
        return replace(
            self, radius=self.radius + self.over_leaves(np.maximum, leaf_radii)
        )


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_sq_norms = squared_norms(centres) / 2
    nearest = np.zeros(len(points), np.int64)
    for start in range(0, len(points), _TILE_SIZE):
        nearest[start : start + _TILE_SIZE] = (
            points[start : start + _TILE_SIZE] @ centres.T - half_sq_norms
        ).argmax(axis=1)
    return nearest


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select centres more than ``radius`` apart until every point is within ``radius`` of one."""
    margin = squared_norms(points) / 2 - radius**2 / 4
    centres = np.zeros(0, np.int64)
    for start in range(0, len(points), _TILE_SIZE):
        candidates = np.arange(start, min(start + _TILE_SIZE, len(points)))
        for tile in np.split(centres, range(_TILE_SIZE, len(centres), _TILE_SIZE)):
            candidates = candidates[
                ~(
                    points[candidates] @ points[tile].T - margin[tile]
                    >= margin[candidates, None]
                ).any(axis=1)
            ]
        covers = np.triu(
            points[candidates] @ points[candidates].T - margin[candidates]
            >= margin[candidates, None],
            1,
        )
        is_uncovered = np.ones(len(candidates), bool)
        for row in np.flatnonzero(covers.any(axis=1)):
            if is_uncovered[row]:
                is_uncovered &= ~covers[row]
        centres = np.concatenate([centres, candidates[is_uncovered]])
    return centres


def _split_node(
    centred_points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split points given relative to a node's centre. Return their order (by child, centre first) and child sizes.

    The node is on the lowest level whose power-of-two radius covers its points. Its children are one level down.
    """
    centres = _greedy_cover(centred_points, 2.0 ** (np.ceil(np.log2(radius)) - 1))
    is_covered = np.ones(len(centred_points), bool)
    is_covered[centres] = False
    child_idx = np.zeros(len(centred_points), np.int64)
    child_idx[centres] = np.arange(len(centres))
    child_idx[is_covered] = find_nearest_centres(
        centred_points[is_covered], centred_points[centres]
    )
    # Group the leaves after the first child, so that whole batches of siblings have zero radius.
    sizes = np.bincount(child_idx)
    sorts_last = np.append(False, sizes[1:] > 1)
    return (
        np.lexsort((is_covered, child_idx, sorts_last[child_idx])),
        sizes[np.argsort(sorts_last, kind="stable")],
    )


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from at least one point. Return it with the point index of each node's centre.

    Levels are nested: a node's first child shares its centre. Levels without a split are
    omitted, and each node stores the exact distance to its farthest point.
    """
    order = np.arange(len(points))
    first_leaf = [0]
    n_leaves = [len(points)]
    internal_nodes = []
    queue = deque([(0, 0)] if len(points) > 1 else [])
    while queue:
        node, depth = queue.popleft()
        members = order[first_leaf[node] : first_leaf[node] + n_leaves[node]]
        centred_points = points[members] - points[members[0]]
        max_distance = np.sqrt(squared_norms(centred_points).max())
        sizes = np.ones(len(members), np.int64)
        if len(members) > 2 and max_distance > 0 and depth < _MAX_DEPTH:
            member_order, sizes = _split_node(centred_points, max_distance)
            members[:] = members[member_order]
        internal_nodes.append((node, max_distance, len(first_leaf), len(sizes)))
        queue.extend(
            (len(first_leaf) + child, depth + 1) for child in np.flatnonzero(sizes > 1)
        )
        first_leaf.extend((first_leaf[node] + sizes_to_offsets(sizes)[:-1]).tolist())
        n_leaves.extend(sizes.tolist())

    n_nodes = len(first_leaf)
    radius = np.zeros(n_nodes)
    first_child = np.arange(n_nodes)
    n_children = np.ones(n_nodes, np.int64)
    for node, *fields in internal_nodes:
        radius[node], first_child[node], n_children[node] = fields
    centre_idx = order[first_leaf]
    tree = CoverTree(
        points[centre_idx],
        radius,
        first_child,
        n_children,
        np.array(first_leaf),
        np.array(n_leaves),
    )
    return tree, centre_idx


def _batch_children(
    tree: CoverTree, parents: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the children of ``parents`` in batches of (child nodes, indices into ``parents``, child centres)."""
    parent_idx, child_offset = enumerate_members(tree.n_children[parents])
    children = tree.first_child[parents[parent_idx]] + child_offset
    batches = (
        slice(start, start + _TILE_SIZE)
        for start in range(0, len(children), _TILE_SIZE)
    )
    return [
        (children[batch], parent_idx[batch], tree.centre[children[batch]])
        for batch in batches
    ]


def _tiled_dot_products(
    left: CoverTree,
    right: CoverTree,
    a: np.ndarray,
    b: np.ndarray,
    can_prune: BatchFilter,
    pair_mask: np.ndarray | None = None,
) -> Iterator[NodePairs]:
    """Yield tiles of dot products between all children of ``a`` and ``b``, with NaN outside ``pair_mask``."""
    column_batches = _batch_children(right, b)
    for rows, row_parents, row_centres in _batch_children(left, a):
        for columns, column_parents, column_centres in column_batches:
            if can_prune(rows, columns):
                continue
            products = row_centres @ column_centres.T
            if pair_mask is not None:
                np.putmask(products, ~pair_mask[:, column_parents][row_parents], np.nan)
            yield rows[:, None], columns[None, :], products


def _paired_dot_products(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray
) -> Iterator[NodePairs]:
    """Yield dot products only between the children of each node pair ``(a[i], b[i])``."""
    sizes = left.n_children[a] * right.n_children[b]
    for batch in batch_slices(sizes, 32 * _TILE_SIZE):
        pair_idx, flat_idx = enumerate_members(sizes[batch])
        parents_a = a[batch][pair_idx]
        parents_b = b[batch][pair_idx]
        row, column = np.divmod(flat_idx, right.n_children[parents_b])
        rows = left.first_child[parents_a] + row
        columns = right.first_child[parents_b] + column
        yield rows, columns, np.einsum(
            "ij,ij->i", left.centre[rows], right.centre[columns]
        )


def _child_pairs(
    left: CoverTree,
    right: CoverTree,
    a: np.ndarray,
    b: np.ndarray,
    can_prune: BatchFilter,
) -> Iterator[NodePairs]:
    """Expand node pairs into child pairs, using matrix multiplication where the pairs are dense enough."""
    sizes = left.n_children[a] * right.n_children[b]
    (unique_a, row), (unique_b, column) = (
        np.unique(nodes, return_inverse=True) for nodes in (a, b)
    )
    if (
        left.n_children[unique_a].sum() * right.n_children[unique_b].sum()
        <= _MATMUL_SPEEDUP * sizes.sum()
    ):
        pair_mask = np.zeros((len(unique_a), len(unique_b)), bool)
        pair_mask[row, column] = True
        yield from _tiled_dot_products(
            left,
            right,
            unique_a,
            unique_b,
            can_prune,
            None if pair_mask.all() else pair_mask,
        )
        return
    is_small = sizes < 4 * _TILE_SIZE
    yield from _paired_dot_products(left, right, a[is_small], b[is_small])
    for pair_idx in np.flatnonzero(~is_small):
        yield from _tiled_dot_products(
            left, right, a[pair_idx, None], b[pair_idx, None], can_prune
        )


def traverse_dual_tree(
    left: CoverTree,
    right: CoverTree,
    may_match: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    can_prune: BatchFilter = lambda a, b: False,
) -> Iterator[NodePairs]:
    """Traverse both trees together and yield batches of the leaf pairs not pruned by ``may_match``.

    Rejecting a node pair prunes all its descendant pairs. The traversal is depth-first and lazy, so
    callers can tighten the predicate based on earlier results. NaN products are matrix padding and
    are skipped regardless of the predicate. Tiles for which ``can_prune`` returns True are never computed.
    """

    def descend(
        a: np.ndarray, b: np.ndarray, products: np.ndarray
    ) -> Iterator[NodePairs]:
        candidates = np.flatnonzero(may_match(a, b, products))
        candidates = candidates[~np.isnan(products.take(candidates))]
        if not len(candidates):
            return
        coords = np.unravel_index(candidates, products.shape)
        a = a.take(coords[0])
        b = b.take(coords[-1])
        products = products.take(candidates)
        is_leaf_pair = (left.n_leaves[a] == 1) & (right.n_leaves[b] == 1)
        if is_leaf_pair.any():
            yield a[is_leaf_pair], b[is_leaf_pair], products[is_leaf_pair]
        if not is_leaf_pair.all():
            for children in _child_pairs(
                left, right, a[~is_leaf_pair], b[~is_leaf_pair], can_prune
            ):
                yield from descend(*children)

    root = np.zeros(1, np.int64)
    return descend(root, root, left.centre[:1] @ right.centre[0])
