"""Single-machine reference implementations for validating Spark jobs that have no SQL equivalent."""

import ast
from collections.abc import Callable

import numpy as np
import pandas as pd


def feature_matrix(
    cohort: pd.DataFrame, rows: pd.DataFrame | None = None
) -> np.ndarray:
    """Encode ``rows`` (the cohort by default) as dense feature vectors using the cohort's statistics."""
    rows = cohort if rows is None else rows
    features = cohort.drop(columns=["student_id", "g3"], errors="ignore").dropna(
        axis=1, how="all"
    )
    numeric_features, one_hot_features = [], []
    for name, values in features.items():
        if values.dtype == object:
            imputed = rows[name].where(rows[name].notna(), min(values.mode()))
            one_hot_features += [
                imputed == category for category in sorted(values.dropna().unique())
            ]
        else:
            imputed = values.fillna(values.median())
            std = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
            numeric_features.append(
                (rows[name].fillna(values.median()) - imputed.mean()) / std
            )
    return np.array(numeric_features + one_hot_features, dtype=float).T


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    ).T


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def run_lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).round(9).argmin(axis=1)
        prev_centroids = centroids
        centroids = centroids.copy()
        centroids[np.unique(labels)] = cluster_means(points, labels)
        if ((centroids - prev_centroids) ** 2).sum() <= 1e-4 * points.var(
            axis=0
        ).mean():
            break
    return centroids, iteration


def fit_best_kmeans(
    points: np.ndarray, k: int, n_init: int = 20
) -> tuple[float, np.ndarray]:
    """Return the lowest inertia over ``n_init`` k-means++ initializations, with the corresponding labels."""
    rng, results = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (
                min_distances := squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_distances / min_distances.sum())
                    ],
                ]
            )
        distances = squared_distances(points, run_lloyd(points, centroids)[0])
        results.append((distances.min(axis=1).sum(), distances.argmin(axis=1)))
    return min(results, key=lambda result: result[0])


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(
        np.maximum(squared_norms[:, None] + squared_norms - 2 * points @ points.T, 0)
    )
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if n_peers := (labels == label).sum() - 1:
            intra_distance = distances[i, labels == label].sum() / n_peers
            inter_distance = min(
                distances[i, labels == other_label].mean()
                for other_label in set(labels) - {label}
            )
            scores[i] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance, 1e-300
            )
    return scores


def degree(x: float, shape: str, a: float, b: float, c: float) -> float:
    """Return the fuzzy membership degree of ``x``: constant outside the breakpoints, piecewise linear between them."""
    upper_bound = c if shape == "triangle" else b
    if not a < x < upper_bound:
        return float(shape == ("left" if x <= a else "right"))
    zero_at, one_at = {
        "left": (b, a),
        "right": (a, b),
        "triangle": (a if x <= b else c, b),
    }[shape]
    return (x - zero_at) / (one_at - zero_at)


def evaluate_premise(premise: str, get_value: Callable[[str], float]) -> float:
    """Evaluate a well-formed premise, parsed as a Python expression, and clip the result to [0, 1]."""

    def evaluate_node(node: ast.expr) -> float:
        if isinstance(node, ast.Name):
            return get_value(node.id)
        values = [evaluate_node(argument) for argument in node.args]
        return {"AND": min(values), "OR": max(values), "NOT": 1 - values[0]}[
            node.func.id
        ]

    return min(
        max(evaluate_node(ast.parse(premise.strip(), mode="eval").body), 0.0), 1.0
    )
