"""Exact search for the highest inner products by a dual-tree traversal of cover trees.

Both sides are indexed. A node has one of its points as centre and a covering radius, the distance to
its farthest point; its children are centres that lie far apart. The inner products between a query
node and a data node cannot exceed a bound that follows from the two centres and radii, so a pair of
nodes is skipped when that bound is below the worst k-th best score within the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 64
NOTHING = -(2**63 - 1)  # the score of an unused place


@dataclass
class Node:
    """A range of the tree's reordered points, covered by a ball around one of them."""

    low: int
    high: int
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """``ids`` and ``points`` in tree order, and the root node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.ids, self.points, self.leaf = ids.copy(), points.copy(), leaf
        self.root = self._node(0, len(ids))

    def _node(self, low: int, high: int) -> Node:
        points = self.points[low:high]
        distance = np.linalg.norm(points - points[0], axis=1)
        node = Node(low, high, points[0].copy(), float(np.linalg.norm(points[0])), float(distance.max()))
        if high - low <= self.leaf or node.radius == 0:
            return node
        # Take the point farthest from all centres as the next, until balls of half the radius cover all.
        nearest, centres = np.zeros(len(points), np.int64), 1
        while distance.max() > node.radius / 2 and centres < max(2, len(points) // self.leaf):
            away = np.linalg.norm(points - points[distance.argmax()], axis=1)
            closer = away < distance
            nearest[closer], distance = centres, np.minimum(distance, away)
            centres += 1
        order = np.argsort(nearest, kind="stable")
        self.ids[low:high], self.points[low:high] = self.ids[low:high][order], points[order]
        ends = low + np.cumsum(np.bincount(nearest, minlength=centres))
        node.children = [self._node(a, b) for a, b in zip([low, *ends[:-1]], ends, strict=True) if a < b]
        return node


def _bound(a: Node, b: Node) -> float:
    most = float(a.centre @ b.centre) + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return most + 1e-9 * (a.length + a.radius) * (b.length + b.radius)


def top_products(queries: CoverTree, data: CoverTree, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids and scores of every query, in the order of the query tree.

    ``floor`` holds a score that each query is known to reach k times; lower ones are of no interest.
    Ties go to smaller ids; a point never meets the query of its own id. Unused places have the id -1.
    """
    exact = 2.0**53 > max(1.0, np.abs(queries.points).max() * np.abs(data.points).max() * data.points.shape[1])
    left, right = (x.points if exact else x.points.astype(np.int64) for x in (queries, data))
    scores = np.full((len(queries.ids), k), NOTHING)
    ids = np.full((len(queries.ids), k), -1)
    floor = floor.astype(np.float64)
    todo = [(_bound(queries.root, data.root), queries.root, data.root)]
    while todo:
        bound, a, b = todo.pop()
        if bound < floor[a.low:a.high].min():
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            todo += [(_bound(child, b), child, b) for child in a.children]
        elif b.children:
            todo += sorted(((_bound(a, child), a, child) for child in b.children), key=lambda x: x[0])
        else:
            own, other = slice(a.low, a.high), slice(b.low, b.high)
            found = (left[own] @ right[other].T).astype(np.int64)
            found[queries.ids[own, None] == data.ids[None, other]] = NOTHING
            better = np.flatnonzero(found.max(axis=1) >= floor[own])
            if len(better):
                rows = a.low + better
                all_scores = np.concatenate([scores[rows], found[better]], axis=1)
                all_ids = np.concatenate([ids[rows], np.broadcast_to(data.ids[other], found[better].shape)], axis=1)
                all_ids[all_scores == NOTHING] = -1
                best = np.lexsort((all_ids, -all_scores))[:, :k]
                scores[rows] = np.take_along_axis(all_scores, best, axis=1)
                ids[rows] = np.take_along_axis(all_ids, best, axis=1)
                full = rows[ids[rows, -1] >= 0]
                floor[full] = np.maximum(floor[full], scores[full, -1])
    return ids, scores
