"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction


def components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    groups, unvisited = [], set(neighbours)
    while unvisited:
        frontier = {unvisited.pop()}
        groups.append(set())
        while frontier:
            groups[-1] |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - groups[-1]
        unvisited -= groups[-1]
    return groups


def page_rank(
    edge_weights: dict[tuple, int], iterations: int, damping: float = 0.85
) -> dict:
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def find_similar_pairs(
    sets: dict[str, set], threshold: Fraction, min_size: int
) -> list[tuple]:
    names = sorted(name for name, members in sets.items() if len(members) >= min_size)
    pairs = itertools.combinations(names, 2)
    scored_pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def group_by_session(deliveries: list[dict]) -> dict[str, list[dict]]:
    """Return each session's events in event-time order, keeping only the first delivery of each event."""
    first_deliveries = {}
    for row in sorted(deliveries, key=lambda row: row["received_at"]):
        first_deliveries.setdefault(row["event_id"], row)
    valid_events = [
        row
        for row in first_deliveries.values()
        if row["session_id"] is not None and row["event_time"] is not None
    ]
    sessions = defaultdict(list)
    for row in sorted(
        valid_events, key=lambda row: (row["event_time"], row["event_id"])
    ):
        sessions[row["session_id"]].append(row)
    return sessions
