"""Brute-force reference implementations for verifying the library on small inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.support import Vectors

Rating = tuple[int, int, float]


def ends(rating: Rating) -> tuple[tuple[str, int], tuple[str, int]]:
    return ("user", rating[0]), ("item", rating[1])


def count_ratings_by_id(ratings: Iterable[Rating]) -> Counter:
    return Counter(key for rating in ratings for key in ends(rating))


def filter_scorable(ratings: Iterable[Rating], vectors: Vectors) -> list[Rating]:
    return [rating for rating in ratings if all(key in vectors for key in ends(rating))]


def rmse(ratings: Iterable[Rating], vectors: Vectors) -> float | None:
    squared_errors = [
        (score - vectors["user", user] @ vectors["item", item]) ** 2
        for user, item, score in filter_scorable(ratings, vectors)
    ]
    return math.sqrt(np.mean(squared_errors)) if squared_errors else None


def update(p, q, score, step_size, user_penalty, item_penalty):
    residual = score - p @ q
    p = p + 2 * step_size * (residual * q - user_penalty * p)
    return p, q + 2 * step_size * (residual * p - item_penalty * q)


def train_deterministic(ratings: list[Rating], vectors: Vectors, iterations: int):
    """Run sequential SGD and return rows for the final vectors and the training curve."""
    scorable = filter_scorable(ratings, vectors)
    counts = count_ratings_by_id(scorable)
    n_updates = Counter()
    curve = []
    updates_before = 10_000
    for iteration in range(iterations):
        block_updates = Counter()
        for rating in scorable:
            if (rating[1] - rating[0] - iteration) % 16 == 0:
                user, item = ends(rating)
                block_updates[rating[0] % 16] += 1
                step_size = (
                    100 + updates_before + block_updates[rating[0] % 16]
                ) ** -0.5
                penalties = 0.02 / counts[user], 0.02 / counts[item]
                updated = update(
                    vectors[user], vectors[item], rating[2], step_size, *penalties
                )
                vectors[user], vectors[item] = updated
                n_updates.update((user, item))
        curve.append(
            (iteration, block_updates.total(), updates_before, rmse(scorable, vectors))
        )
        updates_before += block_updates.total()
    return [(*key, n_updates[key], vector) for key, vector in vectors.items()], curve


def solve_ridge(
    examples: list[tuple[np.ndarray, float]], penalty: float = 0.02
) -> np.ndarray:
    features, scores = map(np.array, zip(*examples))
    rank = features.shape[1]
    design = np.vstack([features, math.sqrt(penalty) * np.eye(rank)])
    return np.linalg.lstsq(design, np.concatenate([scores, np.zeros(rank)]))[0]


def fit_als(ratings: list[Rating], vectors: Vectors, alternations: int) -> list[tuple]:
    """Refit ``vectors`` in place with ALS and return the objective and RMSE per iteration."""
    scorable = filter_scorable(ratings, vectors)
    history = []
    for iteration in range(alternations + 1):
        for side in (0, 1) if iteration else ():
            examples = defaultdict(list)
            for rating in scorable:
                examples[ends(rating)[side]].append(
                    (vectors[ends(rating)[1 - side]], rating[2])
                )
            vectors.update({key: solve_ridge(rows) for key, rows in examples.items()})
        error = rmse(scorable, vectors)
        penalty = 0.02 * sum(
            vectors[key] @ vectors[key] for key in count_ratings_by_id(scorable)
        )
        history.append(
            (iteration, len(scorable) * (error or 0.0) ** 2 + penalty, error)
        )
    return history


def fold_in(ratings: list[Rating], vectors: Vectors) -> list[tuple]:
    examples = defaultdict(list)
    for rating in ratings:
        for target_key, other_key in (ends(rating), ends(rating)[::-1]):
            if target_key not in vectors and other_key in vectors:
                examples[target_key].append((vectors[other_key], rating[2]))
    return [(*key, len(rows), solve_ridge(rows)) for key, rows in examples.items()]


def compute_biases(ratings: list[Rating], alternations: int = 10) -> list[tuple]:
    mean = sum(score for _, _, score in ratings) / max(len(ratings), 1)
    counts = count_ratings_by_id(ratings)
    bias = defaultdict(float)
    for side in (1, 0) * alternations:
        residual_sums = defaultdict(float)
        for rating in ratings:
            residual_sums[ends(rating)[side]] += (
                rating[2] - mean - bias[ends(rating)[1 - side]]
            )
        bias.update(
            {key: value / (counts[key] + 5) for key, value in residual_sums.items()}
        )
    return [(*key, count, bias[key]) for key, count in counts.items()]


def find_connected_components(ratings: list[Rating]) -> list[tuple]:
    neighbours = defaultdict(set)
    for user, item in map(ends, ratings):
        neighbours[user].add(item)
        neighbours[item].add(user)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        users = [id_ for side, id_ in component if side == "user"]
        rows += [
            (*key, min(users), len(users), len(component) - len(users))
            for key in component
        ]
    return rows


def find_top_k_matches(
    queries: dict, candidates: dict, k: int, cosine=False, excluded=frozenset()
):
    """Score and sort all pairs; return the top ``k`` (query, rank, match, score) rows per query."""
    ids = np.array(list(candidates), dtype=np.int64)
    rows = []
    matrix = np.array(list(candidates.values()))
    for query, vector in queries.items() if candidates else ():
        scores = (matrix * vector).cumsum(axis=1)[:, -1]
        if cosine:
            scores /= np.linalg.norm(matrix, axis=1) * np.linalg.norm(vector)
        order = np.lexsort((ids, -(scores.round(9) if cosine else scores)))
        allowed = (i for i in order if (query, ids[i]) not in excluded)
        top_k = zip(range(1, k + 1), allowed)
        rows += [(query, rank, int(ids[i]), float(scores[i])) for rank, i in top_k]
    return rows
