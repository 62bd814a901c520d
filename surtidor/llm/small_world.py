"""Hierarchical navigable small-world graph over the vectors of one shard, in flat arrays.

Larger inner products are nearer. One more component gives all vectors the same
length, so that the graph can link them by inner product like points on a sphere.
Points are inserted and searched many at a time with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BUILD_WIDTH = 48
SEARCH_WIDTH = 128
TOGETHER = 256


@dataclass
class Graph:
    """``links[l][i]`` are the neighbours of point i on level l (-1: none); ``entry`` is on the top level."""

    points: np.ndarray
    links: list[np.ndarray]
    entry: int


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes every length ``longest``."""
    left = np.maximum(longest**2 - (vectors.astype(float) ** 2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(left)]).astype(np.float32)


def beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` points found from ``starts`` for each query: ids (-1: none) and inner products, best first."""
    rows = np.arange(len(queries))
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    open_ = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), len(points)), bool)
    ids[:, 0], near[:, 0], open_[:, 0] = starts, (points[starts] * queries).sum(1), True
    seen[rows, starts] = True
    while len(rows):
        now = np.where(open_[rows], near[rows], -np.inf)
        at = now.argmax(1)
        going = now[np.arange(len(rows)), at] > -np.inf
        rows, at = rows[going], at[going]
        if not len(rows):
            break
        open_[rows, at] = False
        found = links[ids[rows, at]]
        new = (found >= 0) & ~seen[rows[:, None], found]
        seen[rows[:, None], np.where(found >= 0, found, ids[rows, at][:, None])] = True
        reached = np.where(new, np.matmul(points[found], queries[rows][:, :, None])[:, :, 0], -np.inf)
        all_near = np.concatenate([near[rows], reached], 1)
        keep = np.argpartition(-all_near, width - 1, 1)[:, :width]
        pick = lambda old, more: np.take_along_axis(np.concatenate([old[rows], more], 1), keep, 1)
        ids[rows], open_[rows], near[rows] = pick(ids, np.where(new, found, -1)), pick(open_, new), np.take_along_axis(all_near, keep, 1)
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def spread(points: np.ndarray, around: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` candidates (-1: none) per point, nearest first, none nearer to a chosen one than to the point."""
    near = np.where(candidates >= 0, np.matmul(points[candidates], points[around][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-near, 1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    between = np.matmul(points[candidates], points[candidates].transpose(0, 2, 1))
    chosen, closest, count = np.zeros(candidates.shape, bool), np.full(candidates.shape, -np.inf), np.zeros(len(around), int)
    for k in range(candidates.shape[1]):
        take = (candidates[:, k] >= 0) & (near[:, k] > closest[:, k]) & (count < most)
        chosen[:, k] = take
        count += take
        closest = np.where(take[:, None], np.maximum(closest, between[:, k]), closest)
    # Places left free go to the nearest of the others: more links find more neighbours.
    rank = np.where(chosen, 0, np.where(candidates >= 0, 1, 2)) * candidates.shape[1] + np.arange(candidates.shape[1])
    return np.take_along_axis(np.where(candidates >= 0, candidates, -1), np.argsort(rank, 1)[:, :most], 1)


def _link(points: np.ndarray, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
    """Link new points to a spread choice of their candidates, and these back to them."""
    most = links.shape[1]
    chosen = spread(points, new, candidates, most)
    links[new, : chosen.shape[1]] = chosen
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-(points[source] * points[target]).sum(1), target))
    source, target = source[order], target[order]
    owners, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    back = np.full((len(owners), most), -1)
    fits = place < most
    back[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
    back[(back[:, :, None] == links[owners][:, None, :]).any(2)] = -1
    for i in range(0, len(owners), TOGETHER):
        some = slice(i, i + TOGETHER)
        links[owners[some]] = spread(points, owners[some], np.concatenate([links[owners[some]], back[some]], 1), most)


def build(points: np.ndarray, seed: int = 1) -> Graph:
    """Insert all points, in their order, into a new graph."""
    levels = (-np.log(1 - np.random.default_rng(seed).random(len(points))) / np.log(LINKS)).astype(int)
    levels[0] = levels.max()
    graph = Graph(points, [np.full((len(points), LINKS * (2 if level == 0 else 1)), -1) for level in range(levels[0] + 1)], 0)
    done = 1
    while done < len(points):
        new = np.arange(done, min(len(points), done + min(done, TOGETHER)))
        starts = np.zeros(len(new), int)
        for level in range(levels[0], -1, -1):
            on = levels[new] >= level
            found, _ = beam(points, graph.links[level], points[new], starts, BUILD_WIDTH if on.any() else 1)
            starts = found[:, 0]
            if on.any():
                mine = new[on]
                # Points inserted together cannot find each other in the graph yet.
                each = points[mine] @ points[mine].T
                np.fill_diagonal(each, -np.inf)
                peers = np.argsort(-each, 1)[:, : min(LINKS, len(mine) - 1)]
                _link(points, graph.links[level], mine, np.concatenate([found[on], mine[peers]], 1))
        done = int(new[-1]) + 1
    return graph


def search(graph: Graph, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """Ids of up to ``width`` near points for each query (-1: none), nearest first."""
    out = []
    for i in range(0, len(queries), TOGETHER):
        some = queries[i : i + TOGETHER]
        starts = np.full(len(some), graph.entry)
        for links in graph.links[:0:-1]:
            starts = beam(graph.points, links, some, starts, 1)[0][:, 0]
        out.append(beam(graph.points, graph.links[0], some, starts, min(width, len(graph.points)))[0])
    return np.concatenate(out)
