"""Reference models that compute each submission's expected predictions from its best parameters."""

import numpy as np

from tests import brute_force


def forest(points, outcomes, queries, mtry, min_n):
    return brute_force.forest(points, outcomes, queries, mtry, min_n, trees=300)


def knn(points, outcomes, queries, neighbors):
    return brute_force.knn_votes(points, outcomes, queries, [neighbors])[neighbors]


def machine(points, outcomes, queries, cost):
    points, queries = brute_force.standardize(points, queries)
    folds = np.random.default_rng(0).permutation(len(points)) % 3
    oof_margins = np.zeros(len(points))
    for fold in range(3):
        beta = brute_force.fit_svm(points[folds != fold], outcomes[folds != fold], cost)
        oof_margins[folds == fold] = brute_force.linear_scores(
            points[folds == fold], beta
        )
    intercept, slope = brute_force.fit_sigmoid(oof_margins, outcomes)
    margins = brute_force.linear_scores(
        queries, brute_force.fit_svm(points, outcomes, cost)
    )
    return brute_force.sigmoid(intercept + slope * margins)


# (job, feature stage, reference model, mean absolute error tolerance)
# The tolerance is loose only where the job and the reference use different random draws.
CASES = [
    ("submit_elastic_net", "encoded", brute_force.logistic, 1e-6),
    ("submit_forest", "encoded", forest, 0.03),
    ("submit_naive_bayes", "encoded", brute_force.kernel_bayes, 1e-6),
    ("submit_knn", "standardized", knn, 1e-5),
    ("submit_naive_bayes_pca", "components", brute_force.kernel_bayes, 1e-6),
    ("submit_knn_pca", "components", knn, 1e-5),
    ("submit_svm_pca", "components", machine, 0.02),
    ("submit_logistic_smote", "encoded", brute_force.logistic, 0.03),
    ("submit_elastic_net_smote", "encoded", brute_force.logistic, 0.03),
    ("submit_forest_smote", "encoded", forest, 0.05),
    ("submit_naive_bayes_smote", "encoded", brute_force.kernel_bayes, 0.03),
    ("submit_knn_smote", "standardized", knn, 0.06),
    ("submit_naive_bayes_pca_smote", "components", brute_force.kernel_bayes, 0.05),
    ("submit_knn_pca_smote", "components", knn, 0.06),
    ("submit_svm_pca_smote", "components", machine, 0.04),
]


def assert_matches_direct_fit(tables, case, best_params, predictions):
    name, stage, model, tolerance = case
    threshold = 0.01 if name == "submit_logistic_smote" else 0.001
    points, outcomes, queries, _ = tables.features(stage, threshold=threshold)
    if name.endswith("_smote"):
        points, outcomes = brute_force.smote(points, outcomes)
    assert (
        np.mean(np.abs(predictions - model(points, outcomes, queries, **best_params)))
        < tolerance
    ), name
