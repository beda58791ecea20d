"""The clustering program in plain Python, on all points at once."""

from __future__ import annotations

import hashlib
import math


def distance(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b, strict=True)))


def exponential(seed, number, name):
    digest = hashlib.md5(f"{seed}:{number}:{name}".encode()).hexdigest()
    return -math.log((int(digest[:12], 16) + 0.5) / 2**48)


def nearest(point, centers):
    return min((distance(point, c), i) for i, c in enumerate(centers))


def seeds(points, k, seed):
    """Names of the drawn points. ``points``: name -> (weight, coordinates)."""
    drawn = [min(points, key=lambda p: (exponential(seed, 0, p), p))]
    while len(drawn) < k:
        centers = [points[d][1] for d in drawn]
        mass = {p: w * nearest(x, centers)[0] for p, (w, x) in points.items()}
        usable = [p for p in points if mass[p] > 0]
        if not usable:
            break
        drawn.append(min(usable, key=lambda p: (exponential(seed, len(drawn), p) / mass[p], p)))
    return drawn


def cost(points, centers):
    return sum(nearest(x, centers)[0] for _, x in points.values()) / len(points)


def cluster(points, k, iterations, seed):
    """Final centers, and the cost before and after refinement."""
    centers = [points[d][1] for d in seeds(points, k, seed)]
    best = before = cost(points, centers)
    for _ in range(iterations):
        members = [[] for _ in centers]
        for w, x in points.values():
            members[nearest(x, centers)[1]].append((w, x))
        moved = [
            [sum(w * x[j] for w, x in m) / sum(w for w, _ in m) for j in range(len(c))] if sum(w for w, _ in m) else c
            for c, m in zip(centers, members, strict=True)
        ]
        if not cost(points, moved) < best:
            break
        centers, best = moved, cost(points, moved)
    return centers, before, best
