"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd

from grantcast.conventions import PREDICTORS


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def auc(scores, outcomes) -> float:
    denied = np.sort(scores[outcomes == 0])
    ranks = [
        np.searchsorted(denied, scores[outcomes == 1], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(denied)


def level_effects(counts, granted, mu, sigma):
    """Solve granted - counts * p = b / sigma^2 for each level's random effect b by bisection."""
    low, high = np.clip([(granted - counts) * sigma**2, granted * sigma**2], -30, 30)
    for _ in range(52):
        mid = (low + high) / 2
        too_low = sigma**2 * (granted - counts * sigmoid(mu + mid)) > mid
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return (low + high) / 2


def fit_random_intercept(counts, granted) -> tuple[float, float]:
    """Maximise the Laplace-approximated likelihood by coarse-to-fine grid search."""
    if granted.sum() in (0, counts.sum()):
        return 0.0, 0.0
    pooled_logit = np.log(granted.sum() / (counts.sum() - granted.sum()))
    (counts, granted), weights = np.unique(
        [counts, granted], axis=1, return_counts=True
    )
    offsets = np.array(
        [(0, 0), *((i, j) for i in range(-2, 3) for j in range(-2, 3))]
    ).T[..., None]

    def search_grid(mus, sigmas):
        effects = level_effects(counts, granted, mus, sigmas)
        p = np.clip(sigmoid(mus + effects), 1e-15, 1 - 1e-15)
        terms = granted * np.log(p) + (counts - granted) * np.log(1 - p)
        terms -= (
            effects**2 / (2 * sigmas**2)
            + np.log1p(sigmas**2 * counts * p * (1 - p)) / 2
        )
        best = np.argmax((terms * weights).sum(axis=1))
        return best, mus[best, 0], sigmas[best, 0]

    coarse_grid = np.meshgrid(
        pooled_logit + np.linspace(-5, 5, 41), np.linspace(1e-6, 5, 21)
    )
    (_, mu, sigma), step = (
        search_grid(*(axis.reshape(-1, 1) for axis in coarse_grid)),
        0.125,
    )
    while step > 1e-8:
        sigmas = np.clip(sigma + step * offsets[1], 1e-6, 5)
        best, mu, sigma = search_grid(mu + step * offsets[0], sigmas)
        step /= 1.05 if np.abs(offsets[:, best]).max() == 2 else 2.5
    return (mu, sigma) if sigma >= 0.001 else (pooled_logit, 0.0)


class Encoder(NamedTuple):
    levels: pd.DataFrame
    mu: float
    sigma: float
    fallback: float


def pooled_levels(codes, outcomes, threshold: float) -> pd.DataFrame:
    """Return row and grant counts per level, indexed by the code as a string or 'other'."""
    pairs = [
        (code, outcome) for code, outcome in zip(codes, outcomes) if code is not None
    ]
    counts = Counter(code for code, _ in pairs)
    frequent = {code for code, n in counts.items() if n / len(pairs) >= threshold}
    frequent = frequent or set(
        sorted(counts, key=lambda code: (-counts[code], code))[:1]
    )
    pooled = [
        (str(code) if code in frequent else "other", outcome) for code, outcome in pairs
    ]
    by_level = (
        pd.DataFrame(pooled, columns=["level", "outcome"]).groupby("level").outcome
    )
    return by_level.agg(n="size", granted="sum")


def fit_encoder(codes, outcomes, threshold: float) -> Encoder:
    levels = pooled_levels(codes, outcomes, threshold)
    counts = levels.n.to_numpy(float)
    granted = levels.granted.to_numpy(float)
    mu, sigma = fit_random_intercept(counts, granted)
    levels["encoding"] = -(mu + level_effects(counts, granted, mu, sigma))
    trim_count = len(levels) // 10
    trimmed = np.sort(levels.encoding)[trim_count : len(levels) - trim_count]
    return Encoder(levels, mu, sigma, trimmed.mean() if sigma else -mu)


def fit_encoders(training: pd.DataFrame, threshold: float) -> dict[str, Encoder]:
    return {
        name: fit_encoder(training[name], training.outcome, threshold)
        for name in PREDICTORS
    }


def encode(df: pd.DataFrame, encoders: dict[str, Encoder]) -> np.ndarray:
    columns = []
    for name, encoder in encoders.items():
        encodings = {**encoder.levels.encoding.to_dict(), "None": encoder.fallback}
        default = encodings.get("other", encoder.fallback)
        columns.append([encodings.get(str(code), default) for code in df[name]])
    return np.array(columns).T


def indicators(
    training: pd.DataFrame, df: pd.DataFrame, threshold: float
) -> np.ndarray:
    columns = []
    for name in PREDICTORS:
        levels = list(pooled_levels(training[name], training.outcome, threshold).index)
        levels.sort(key=lambda level: np.inf if level == "other" else int(level))
        pooled = np.array(
            [
                str(code) if code is None or str(code) in levels else "other"
                for code in df[name]
            ]
        )
        columns += [pooled == level for level in levels[1:]]
    return np.array(columns, dtype=float).T


def standardize(training, *others) -> list[np.ndarray]:
    has_variance = np.ptp(training, axis=0) > 0
    scale = has_variance / np.where(has_variance, training.std(axis=0, ddof=1), 1)
    return [(points - training.mean(axis=0)) * scale for points in (training, *others)]


def components(scaled) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA loadings that explain 90% of the variance, and all component variances."""
    _, singular_values, vectors = np.linalg.svd(scaled, full_matrices=False)
    variances = singular_values**2 / (len(scaled) - 1)
    loadings = vectors[
        : np.searchsorted(np.cumsum(variances), 0.9 * variances.sum()) + 1
    ]
    return np.array([v * np.sign(v[np.abs(v).argmax()]) for v in loadings]), variances


def with_intercept(points) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), points])


def linear_scores(points, coefficients) -> np.ndarray:
    """Compute row-wise weighted sums. Unlike a matrix product, equal rows score exactly equally."""
    return sum(
        column * weight
        for column, weight in zip(with_intercept(points).T, coefficients)
    )


def fit_logistic(
    points, targets, penalty: float = 0.0, mixture: float = 0.0
) -> np.ndarray:
    """Fit logistic regression by IRLS, with ADMM as the inner solver if there is an L1 penalty."""
    design = with_intercept(points)
    penalised = np.arange(design.shape[1]) > 0
    l1_penalty, (beta, dual) = penalty * mixture * penalised, np.zeros(
        (2, design.shape[1])
    )
    for _ in range(25):
        p = sigmoid(design @ beta)
        hessian = design.T * (p * (1 - p)) @ design / len(p)
        rhs = hessian @ beta + design.T @ (targets - p) / len(p)
        hessian += np.diag(penalty * (1 - mixture) * penalised)
        previous = beta
        if l1_penalty.any():
            beta, dual = solve_lasso(hessian, rhs, l1_penalty, beta, dual)
        else:
            beta = beta + np.linalg.lstsq(hessian, rhs - hessian @ beta, rcond=1e-13)[0]
        if np.abs(beta - previous).max() < 1e-8:
            break
    return beta


def solve_lasso(hessian, rhs, l1_penalty, beta, dual, rho: float = 0.01) -> tuple:
    inverse = np.linalg.inv(hessian + rho * np.eye(len(beta)))
    for _ in range(20_000):
        unthresholded = inverse @ (rhs + rho * (beta - dual)) + dual
        previous = beta + dual
        dual = np.clip(unthresholded, -l1_penalty / rho, l1_penalty / rho)
        beta = unthresholded - dual
        if np.abs(unthresholded - previous).max() < 1e-11:
            break
    return beta, dual


def logistic(points, outcomes, queries, penalty=0.0, mixture=0.0) -> np.ndarray:
    points, queries = standardize(points, queries)
    beta = fit_logistic(points, outcomes, penalty, mixture)
    return sigmoid(linear_scores(queries, beta))


def identifiable_logistic(points, outcomes, queries) -> tuple[np.ndarray, np.ndarray]:
    """Return unpenalised probabilities and a mask of those that are identifiable.

    A prediction is identifiable only within the span of the training rows that are not separated.
    """
    beta = fit_logistic(points, outcomes)
    unseparated = with_intercept(points[np.abs(linear_scores(points, beta)) < 15])
    design = with_intercept(queries)
    gram = unseparated.T @ unseparated
    identifiable = (
        np.abs(design @ np.linalg.pinv(gram, 1e-10) @ gram - design).max(axis=1) < 1e-6
    )
    return sigmoid(design @ beta), identifiable


def log_loss(points, targets, beta) -> float:
    log_odds = with_intercept(points) @ beta
    return np.mean(np.logaddexp(0, log_odds) - targets * log_odds)


def fit_sigmoid(margins, outcomes) -> np.ndarray:
    granted = np.sum(outcomes == 1)
    denied = np.sum(outcomes == 0)
    targets = np.where(outcomes == 1, (granted + 1) / (granted + 2), 1 / (denied + 2))
    if np.ptp(margins) == 0 or not granted or not denied:
        return np.array([np.log(targets.mean() / (1 - targets.mean())), 0])
    return fit_logistic(margins[:, None], targets)


def hinge_objective(points, outcomes, cost: float, beta) -> float:
    slack = 1 - (2 * outcomes - 1) * (with_intercept(points) @ beta)
    return beta[1:] @ beta[1:] / 2 + cost * np.maximum(slack, 0).sum()


def fit_svm(points, outcomes, cost: float) -> np.ndarray:
    """Minimise the hinge objective by iterative quadratic majorisation."""
    signed = with_intercept(points) * (2 * outcomes - 1)[:, None]
    ridge = np.diag([0] + [1 / cost] * points.shape[1])
    beta = np.zeros(signed.shape[1])
    for epsilon in np.geomspace(0.1, 1e-9, 1500):
        abs_slack = np.maximum(np.abs(1 - signed @ beta), epsilon)
        weighted = signed.T / (2 * abs_slack)
        beta = np.linalg.solve(ridge + weighted @ signed, weighted @ (1 + abs_slack))
    return beta


def nearest(
    queries, points, k: int, skip_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k nearest points, breaking ties by lowest index."""
    indices, distances = [], []
    columns = points.T.copy()
    k = min(k, len(points) - skip_self)
    for row, query in enumerate(queries):
        distance = np.sqrt(
            sum((column - value) ** 2 for column, value in zip(columns, query))
        )
        if skip_self:
            distance[row] = np.inf
        candidates = np.flatnonzero(
            distance <= np.partition(distance, k - 1)[k - 1] + 1e-8
        )
        top_k = candidates[np.argsort(distance[candidates].round(9), kind="stable")[:k]]
        indices.append(top_k)
        distances.append(distance[top_k])
    return np.array(indices), np.array(distances)


def knn_votes(points, outcomes, queries, k_values) -> dict[int, np.ndarray]:
    points, queries = standardize(points, queries)
    votes = outcomes[nearest(queries, points, max(k_values))[0]]
    d = points.shape[1]

    def compute_weights(k):
        i = np.arange(1, k + 1)
        increments = i ** (1 + 2 / d) - (i - 1) ** (1 + 2 / d)
        return (1 + d / 2 - d / (2 * k ** (2 / d)) * increments) / k

    return {k: votes[:, :k] @ compute_weights(min(k, len(points))) for k in k_values}


def bandwidth(values) -> float:
    std = values.std(ddof=1) if np.ptp(values) else 0
    spread = min(std, np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34)
    return 0.9 * (spread or std or abs(values[0]) or 1) * len(values) ** -0.2


def density_curve(values, h: float) -> tuple[np.ndarray, np.ndarray]:
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 512)
    distinct, counts = np.unique(values, return_counts=True)
    kernel = np.array([np.exp(-(((x - distinct) / h) ** 2) / 2) @ counts for x in grid])
    kernel /= len(values) * np.sqrt(2 * np.pi)
    return grid, np.where(kernel < 1e-15, 0, kernel / h)


def kernel_bayes(points, outcomes, queries, smoothness: float) -> np.ndarray:
    log_joints = []
    for outcome in (0, 1):
        total = np.full(len(queries), np.log(np.mean(outcomes == outcome)))
        for feature in np.flatnonzero(np.ptp(points, axis=0)):
            values = points[outcomes == outcome, feature]
            x = queries[:, feature]
            density = np.interp(
                x, *density_curve(values, smoothness * bandwidth(values))
            )
            total += np.where(
                np.isfinite(x), np.log(np.where(density == 0, 0.001, density)), 0
            )
        log_joints.append(total)
    return sigmoid(log_joints[1] - log_joints[0])


def best_gini_split(points, outcomes, features) -> tuple[int, float] | None:
    best_split = None
    min_impurity = np.inf
    n = len(outcomes)
    n_left = np.arange(1, n)
    for feature in features:
        order = np.argsort(points[:, feature])
        values = points[order, feature]
        left = np.cumsum(outcomes[order])[:-1]
        right = outcomes.sum() - left
        impurity = left * (n_left - left) / n_left + right * (n - n_left - right) / (
            n - n_left
        )
        impurity[values[:-1] == values[1:]] = np.inf
        idx = impurity.argmin()
        if impurity[idx] < min_impurity:
            best_split = (feature, (values[idx] + values[idx + 1]) / 2)
            min_impurity = impurity[idx]
    return best_split


def forest(points, outcomes, queries, mtry: int, min_n: int, trees: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    total = np.zeros(len(queries))
    for _ in range(trees):
        stack = [(rng.integers(len(points), size=len(points)), np.arange(len(queries)))]
        while stack:
            rows, query_idx = stack.pop()
            grant_rate, split = outcomes[rows].mean(), None
            if len(query_idx) and len(rows) >= min_n and 0 < grant_rate < 1:
                sampled_features = rng.permutation(points.shape[1])[:mtry]
                split = best_gini_split(points[rows], outcomes[rows], sampled_features)
            if split is None:
                total[query_idx] += grant_rate
                continue
            feature, threshold = split
            left = points[rows, feature] <= threshold
            query_left = queries[query_idx, feature] <= threshold
            stack += [
                (rows[left], query_idx[query_left]),
                (rows[~left], query_idx[~query_left]),
            ]
    return total / trees


def score_stored_forest(nodes: pd.DataFrame, queries) -> np.ndarray:
    """Score queries using only the node table, asserting that child counts sum to the parent's."""
    unvisited = {(node.tree, node.node): node for node in nodes.itertuples()}
    stack = [
        (unvisited.pop((tree, 1)), np.arange(len(queries))) for tree in set(nodes.tree)
    ]
    total = np.zeros(len(queries))
    while stack:
        node, query_idx = stack.pop()
        if pd.isna(node.threshold):
            total[query_idx] += node.granted / node.n
            continue
        left, right = (
            unvisited.pop((node.tree, child))
            for child in (node.left_node, node.right_node)
        )
        assert (left.n + right.n, left.granted + right.granted) == (
            node.n,
            node.granted,
        )
        goes_left = queries[query_idx, int(node.feature)] <= node.threshold
        stack += [(left, query_idx[goes_left]), (right, query_idx[~goes_left])]
    assert not unvisited and not nodes.duplicated(["tree", "node"]).any()
    return total / nodes.tree.nunique()


def smote(points, outcomes) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2)
    minority_class = np.bincount(outcomes).argmin()
    minority = points[outcomes == minority_class]
    sources = np.resize(rng.permutation(len(minority)), len(points) - 2 * len(minority))
    neighbors = nearest(minority, minority, 5, skip_self=True)[0]
    sampled_neighbors = neighbors[sources, rng.integers(5, size=len(sources))]
    gaps = rng.random((len(sources), 1))
    synthetic = minority[sources] + gaps * (
        minority[sampled_neighbors] - minority[sources]
    )
    return np.vstack([points, synthetic]), np.append(
        outcomes, np.full(len(synthetic), minority_class)
    )


def live_scores(training: pd.DataFrame, requests: pd.DataFrame) -> np.ndarray:
    """Return the probabilities expected from the live workflow."""
    encoders = fit_encoders(training, 0.001)
    points = encode(training, encoders)
    queries = encode(requests, encoders)
    return logistic(points, training.outcome.to_numpy(), queries, 10**-2.5, 0.5)
