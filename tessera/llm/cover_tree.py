"""Exact top-k inner products by a dual search of two cover trees.

A tree's nodes have a centre and the radius that covers their rows; the children of a node cover it
with balls of at most half its radius.  A pair of nodes is pruned when even the best product that the radii
allow stays below the worst kth score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 64


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover tree over ``vectors[rows]``; copies of one vector end in one leaf of radius 0."""
    root = None
    todo: list[tuple[Node | None, np.ndarray]] = [(None, np.arange(len(vectors)) if rows is None else rows)]
    while todo:
        parent, rows = todo.pop()
        own = vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(np.square(own - centre).sum(axis=1))
        node = Node(rows, centre, float(away.max()) * (1 + 1e-9), float(np.sqrt(centre @ centre)))
        if parent is None:
            root = node
        else:
            parent.children.append(node)
        if len(rows) <= LEAF or node.radius < 1e-6:
            continue
        # Farthest rows become centres until half the radius covers all, or the fan-out is used up.
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        next_ = int(away.argmax())
        for i in range(max(2, min(16, len(rows) // LEAF))):
            d = np.sqrt(np.square(own - own[next_]).sum(axis=1))
            closer = d < nearest
            nearest[closer], owner[closer] = d[closer], i
            next_ = int(nearest.argmax())
            if nearest[next_] <= node.radius / 2:
                break
        todo += [(node, rows[owner == i]) for i in np.unique(owner)]
    return root


class TopK:
    """The k best (score, smallest id) found so far for each query."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        return float(self.scores[rows, -1].min())

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows = rows[useful]
        if len(rows):
            all_scores = np.concatenate((self.scores[rows], scores[useful]), axis=1)
            all_ids = np.concatenate((self.ids[rows], np.broadcast_to(ids, scores.shape)[useful]), axis=1)
            order = np.lexsort((all_ids, -all_scores))[:, :self.k]
            self.scores[rows] = np.take_along_axis(all_scores, order, 1)
            self.ids[rows] = np.take_along_axis(all_ids, order, 1)


def dual_search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> TopK:
    """For each query its k highest inner products with rows of ``data`` that have another id."""
    top = TopK(len(queries), k)
    if not len(queries) or not len(data):
        return top

    def bound(q: Node, x: Node) -> float:
        product = float(q.centre @ x.centre)
        most = product + q.length * x.radius + x.length * q.radius + q.radius * x.radius
        return most + 1e-9 * (abs(most) + 1)

    q_root, x_root = build_tree(queries), build_tree(data)
    todo = [(bound(q_root, x_root), q_root, x_root)]
    while todo:
        most, q, x = todo.pop()
        if most < top.worst(q.rows):
            continue
        if q.children and (not x.children or q.radius >= x.radius):
            todo += [(bound(child, x), child, x) for child in q.children]
        elif x.children:
            # The most promising child is searched first, which raises the bar for the others.
            todo += sorted(((bound(q, child), q, child) for child in x.children), key=lambda pair: pair[0])
        else:
            scores = queries[q.rows] @ data[x.rows].T
            scores[query_ids[q.rows][:, None] == data_ids[x.rows][None, :]] = -np.inf
            top.offer(q.rows, scores, data_ids[x.rows])
    return top
