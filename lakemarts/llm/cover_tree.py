"""Cover trees over unit vectors, with a dual-tree traversal to find all similar pairs.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013).
"""

import math
from dataclasses import dataclass

import numpy as np

from lakemarts.llm.arrays import lengths_to_offsets, concat_ranges

# A node covers points[start:stop]. The first is its centre, and all lie within its radius.
NODE_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("stop", "i4"),
        ("first_child", "i4"),
        ("children", "i4"),
        ("radius", "f8"),
    ]
)
# Exceeds the rounding error of a distance. Bounds only prune or accept pairs beyond this margin.
DISTANCE_TOLERANCE = 1e-6

_CANDIDATES_PER_STEP = 128
_NODES_PER_STRIP = 32


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, a true metric."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as ``points`` in tree order and ``nodes`` with the root first.

    A node's children cover its points at half its scale, and their centres are separated by more
    than that distance. The first child shares its parent's centre, so the levels are nested. A
    leaf references itself as its only child.
    """

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from one or more unit vectors and return it with the point permutation."""
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for start, stop in spans:
            if stop - start == 1:
                nodes.append((start, stop, len(nodes), 1, 0.0))
                continue
            members = points[order[start:stop]]
            radius = float(np.linalg.norm(members - members[0], axis=1).max())
            if radius < DISTANCE_TOLERANCE:
                centres = np.arange(len(members))
            else:
                centres = _assign_cover_centres(
                    members,
                    2.0 ** (math.ceil(math.log2(radius - DISTANCE_TOLERANCE / 2)) - 1),
                )
            is_non_centre = centres != np.arange(len(members))
            order[start:stop] = order[start:stop][np.lexsort([is_non_centre, centres])]
            child_offsets = (
                start + lengths_to_offsets(np.unique(centres, return_counts=True)[1])
            ).tolist()
            nodes.append((start, stop, len(spans), len(child_offsets) - 1, radius))
            spans += zip(child_offsets, child_offsets[1:])
        return cls(points[order], np.array(nodes, NODE_DTYPE)), order

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the direct children of the given nodes."""
        return self.nodes[concat_ranges(nodes["first_child"], nodes["children"])]


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of ``left``-``right`` pairs with similarity >= ``min_cosine``.

    Both trees are traversed together, in batches of adjacent nodes. A node pair is pruned if its
    lower distance bound exceeds the threshold, and all of its point pairs are accepted if its
    upper bound is within the threshold.
    """
    max_distance = chord_distance(min_cosine)
    adjacency = np.zeros((len(left.points), len(right.points)), bool)
    stack = [(left.nodes[:1], right.nodes[:1])]
    while stack:
        queries, references = stack.pop()
        if len(queries) > _NODES_PER_STRIP:
            stack.append((queries[_NODES_PER_STRIP:], references))
            queries = queries[:_NODES_PER_STRIP]
        cosines = left.points[queries["start"]] @ right.points[references["start"]].T
        margins = queries["radius"][:, None] + references["radius"] + DISTANCE_TOLERANCE
        distances = chord_distance(cosines)
        sizes = references["stop"] - references["start"]
        is_leaf_pair = np.outer(queries["stop"] - queries["start"] == 1, sizes == 1)
        accepted = np.where(
            is_leaf_pair, cosines >= min_cosine, distances + margins <= max_distance
        )
        for row in np.flatnonzero(accepted.any(axis=1)):
            columns = concat_ranges(
                references["start"][accepted[row]], sizes[accepted[row]]
            )
            adjacency[queries["start"][row] : queries["stop"][row], columns] = True
        undecided = (distances - margins <= max_distance) & ~accepted & ~is_leaf_pair
        if undecided.any():
            queries = queries[undecided.any(axis=1)]
            references = references[undecided.any(axis=0)]
            stack.append((left.children(queries), right.children(references)))
    return adjacency


def _assign_cover_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre index within ``radius``, keeping centres over ``radius`` apart."""
    centres = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CANDIDATES_PER_STEP]
        covers = points[candidates] @ points[uncovered].T >= 1 - radius * radius / 2
        is_unassigned = np.ones(len(uncovered), bool)
        for row, candidate in enumerate(candidates):
            if is_unassigned[row]:
                newly_assigned = is_unassigned & covers[row]
                centres[uncovered[newly_assigned]] = candidate
                is_unassigned ^= newly_assigned
                is_unassigned[row] = False
        uncovered = uncovered[is_unassigned]
    return centres
