"""Brute-force reference implementations of the algorithms, in plain Python."""

import itertools
import math
from collections import defaultdict

import numpy as np

from tests.rows import distance_m, unit_vector


def components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shortest_paths(edges: list[tuple], source) -> dict:
    """Return (cost, hops) of the cheapest path to each node, breaking ties by fewest hops."""
    best, previous = {source: (0, 0)}, None
    while best != previous:
        previous = dict(best)
        for a, b, weight in edges:
            if a in best:
                best[b] = min(
                    best.get(b, (math.inf, 0)), (best[a][0] + weight, best[a][1] + 1)
                )
    return best


def page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / len(
        node_index
    )
    return dict(zip(node_index, np.linalg.matrix_power(transitions, 512)[0]))


def dbscan(rows: list[tuple], eps_m: float, min_points: int) -> list[tuple]:
    """Return (id, role, cluster) for each (id, lat, lon) row."""
    neighbors = {
        a[0]: {b[0] for b in rows if distance_m(*a[1:], *b[1:]) <= eps_m} for a in rows
    }
    cores = {node for node in neighbors if len(neighbors[node]) >= min_points}
    clusters = components([(a, b) for a in cores for b in neighbors[a] & cores])
    assignments = []
    for node in sorted(neighbors):
        cluster = min(
            (clusters[core] for core in neighbors[node] & cores), default=None
        )
        assignments.append(
            (
                node,
                "core" if node in cores else "noise" if cluster is None else "border",
                cluster,
            )
        )
    return assignments


def group_located_points(points: list) -> dict[int, list]:
    """Group points with valid coordinates by activity id, ordered by ``seq``."""
    tracks = defaultdict(list)
    for point in sorted(points, key=lambda point: point.seq):
        if None not in (point.activity_id, point.lat, point.lon):
            if abs(point.lat) <= 90 and abs(point.lon) <= 180:
                tracks[point.activity_id].append(point)
    return tracks


def find_stays(
    points: list, radius_m: float = 100, min_duration_s: int = 600
) -> list[tuple]:
    """Detect stay points in every track by testing each candidate anchor in order."""
    stays = []
    for activity_id, track in group_located_points(points).items():
        while track:
            anchor = track[0]
            within_radius = (
                distance_m(anchor.lat, anchor.lon, p.lat, p.lon) <= radius_m
                for p in track
            )
            n_points = sum(itertools.takewhile(bool, within_radius))
            last = track[n_points - 1]
            is_stay = (
                last.date_time - anchor.date_time
            ).total_seconds() >= min_duration_s
            if is_stay:
                times = anchor.date_time, last.date_time
                stays.append(
                    (
                        activity_id,
                        anchor.seq,
                        last.seq,
                        n_points,
                        *times,
                        anchor.lat,
                        anchor.lon,
                    )
                )
            track = track[n_points if is_stay else 1 :]
    return sorted(stays)


def distance_to_arc_m(point, start, end) -> float:
    """Return the shortest distance in metres from the point to the arc, using ternary search."""
    p, a, b = (unit_vector(row.lat, row.lon) for row in (point, start, end))

    def chord_length_at(fraction: float) -> float:
        interpolated = [u + fraction * (v - u) for u, v in zip(a, b)]
        return math.dist(
            p, [value / math.hypot(*interpolated) for value in interpolated]
        )

    low, high = 0.0, 1.0
    while (high - low) * math.dist(a, b) > 1e-9:
        third = (high - low) / 3
        if chord_length_at(low + third) < chord_length_at(high - third):
            high -= third
        else:
            low += third
    return 2 * 6_371_000 * math.asin(chord_length_at(low) / 2)


def douglas_peucker_size(track: list, tolerance_m: float) -> int:
    """Count the points retained by standard recursive Douglas-Peucker simplification."""
    distances = [distance_to_arc_m(point, track[0], track[-1]) for point in track[1:-1]]
    if max(distances, default=0) <= tolerance_m:
        return min(len(track), 2)
    split = distances.index(max(distances)) + 1
    segments = track[: split + 1], track[split:]
    return sum(douglas_peucker_size(segment, tolerance_m) for segment in segments) - 1
