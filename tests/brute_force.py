"""Single-machine reference implementations of algorithms that are hard to express in SQL."""

from collections import defaultdict
from itertools import count

import numpy as np


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def partition(labels):
    """Group nodes into sets by label."""
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def connected_components(groups):
    """Merge overlapping ``groups`` into connected components."""
    components = set()
    for group in map(frozenset, groups):
        overlapping = {
            component for component in components if not component.isdisjoint(group)
        }
        components = components - overlapping | {group.union(*overlapping)}
    return components


def shortest_paths(groups, source):
    """Return each reachable node's BFS distance and the smallest group id for its last hop."""
    visited = {source: (0, None)}
    for distance in count(1):
        frontier = {node for node in visited if visited[node][0] == distance - 1}
        if not frontier:
            return visited
        for group_id in sorted(groups):
            if groups[group_id] & frontier:
                visited = (
                    dict.fromkeys(groups[group_id], (distance, group_id)) | visited
                )


def random_walk_scores(groups, reset_prob=0.15):
    """Compute the random walk's stationary distribution (PageRank) by solving its linear system."""
    nodes = sorted(set().union(*groups.values()))
    incidence = np.array(
        [[node in group for group in groups.values()] for node in nodes], float
    )
    transition = (incidence / incidence.sum(1, keepdims=True)) @ (
        incidence / incidence.sum(0)
    ).T
    n = len(nodes)
    scores = np.linalg.solve(
        np.eye(n) - (1 - reset_prob) * transition.T, np.full(n, reset_prob / n)
    )
    return dict(zip(nodes, scores, strict=True))
