"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def count_frequent_itemsets(
    baskets: Iterable[set], size: int, min_support: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def similar_pairs(sets: dict[int, set], threshold: float, min_size: int) -> list[tuple]:
    set_ids = sorted(set_id for set_id, items in sets.items() if len(items) >= min_size)
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(set_ids, 2)
    )
    return [pair for pair in scored_pairs if pair[3] >= threshold]


def song_transitions(plays: Iterable[tuple]) -> list[tuple]:
    """Return (source, target, target ts) for each song change within a session.

    Each play is a (session, ts, artist, song) tuple.
    """
    consecutive_plays = pairwise(sorted(set(plays)))
    return [
        (a[2:], b[2:], b[1])
        for a, b in consecutive_plays
        if a[0] == b[0] and a[2:] != b[2:]
    ]


def page_rank(nodes: set, edges: list[tuple], iterations: int, damping: float) -> dict:
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        new_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target in edges:
            new_scores[target] += damping * scores[source] / out_degree[source]
        scores = new_scores
    return scores


def propagate_labels(nodes: set, weights: dict[tuple, int], iterations: int) -> dict:
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    labels = {node: node for node in nodes}
    for _ in range(iterations):
        prev_labels = dict(labels)
        for node, neighbours in adjacency.items():
            votes = Counter({prev_labels[node]: max(neighbours.values())})
            for neighbour, weight in neighbours.items():
                votes[prev_labels[neighbour]] += weight
            labels[node] = min((-count, label) for label, count in votes.items())[1]
    return labels


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
