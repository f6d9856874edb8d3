"""Standard recipes and hyperparameter grids, and the sixteen submission workflows that use them."""

from __future__ import annotations

from dataclasses import replace

from grantcast.conventions import (
    COARSE_POOLING_THRESHOLD,
    FINE_POOLING_THRESHOLD,
    EXPLAINED_VARIANCE_THRESHOLD,
)
from grantcast.models.bayes import KernelBayes
from grantcast.models.forest import Forest
from grantcast.models.knn import NearestNeighbors
from grantcast.models.logistic import IndicatorLogistic, Logistic
from grantcast.models.svm import LinearSvm
from grantcast.plans.grid import Grid, linear_range, log_range, integer_range
from grantcast.plans.recipe import Recipe
from grantcast.plans.workflow import Workflow

INDICATOR_RECIPE = Recipe(pooling=COARSE_POOLING_THRESHOLD, indicators=True)
ENCODED_RECIPE = Recipe(pooling=FINE_POOLING_THRESHOLD)
COARSE_ENCODED_RECIPE = Recipe(pooling=COARSE_POOLING_THRESHOLD)
STANDARDIZED_RECIPE = replace(ENCODED_RECIPE, normalize=True)
PCA_RECIPE = replace(STANDARDIZED_RECIPE, variance_share=EXPLAINED_VARIANCE_THRESHOLD)

# Each grid sets the conventional search range and the number of values for each hyperparameter.
ELASTIC_NET_GRID = Grid.of(
    Logistic(), penalty=log_range(10, -10, 0, 5), mixture=linear_range(0, 1, 5)
)
FOREST_GRID = Grid.of(
    Forest(trees=500), mtry=integer_range(1, 9, 5), min_n=integer_range(2, 40, 5)
)
BAYES_GRID = Grid.of(
    KernelBayes(), laplace=linear_range(0, 3, 5), smoothness=linear_range(0.5, 1.5, 5)
)
SMOOTHNESS_GRID = Grid.of(KernelBayes(), smoothness=linear_range(0.5, 1.5, 5))
KNN_GRID = Grid.of(NearestNeighbors(), neighbors=integer_range(1, 10, 5))
SHORT_KNN_GRID = Grid.of(NearestNeighbors(), neighbors=integer_range(1, 10, 3))
SVM_GRID = Grid.of(LinearSvm(), cost=log_range(2, -10, 5, 5))


def with_class_balancing(recipe: Recipe) -> Recipe:
    """Return a copy of the recipe with class balancing as its final step."""
    return replace(recipe, balance=True)


SUBMISSIONS = {
    "submit_logistic": Workflow(INDICATOR_RECIPE, Grid.of(IndicatorLogistic())),
    "submit_elastic_net": Workflow(ENCODED_RECIPE, ELASTIC_NET_GRID),
    "submit_forest": Workflow(ENCODED_RECIPE, FOREST_GRID),
    "submit_naive_bayes": Workflow(ENCODED_RECIPE, SMOOTHNESS_GRID),
    "submit_knn": Workflow(STANDARDIZED_RECIPE, KNN_GRID),
    "submit_naive_bayes_pca": Workflow(PCA_RECIPE, SMOOTHNESS_GRID),
    "submit_knn_pca": Workflow(PCA_RECIPE, SHORT_KNN_GRID, folds=3),
    "submit_svm_pca": Workflow(PCA_RECIPE, SVM_GRID),
    "submit_logistic_smote": Workflow(
        with_class_balancing(COARSE_ENCODED_RECIPE), Grid.of(Logistic())
    ),
    "submit_elastic_net_smote": Workflow(
        with_class_balancing(ENCODED_RECIPE), ELASTIC_NET_GRID
    ),
    "submit_forest_smote": Workflow(with_class_balancing(ENCODED_RECIPE), FOREST_GRID),
    "submit_naive_bayes_smote": Workflow(
        with_class_balancing(ENCODED_RECIPE), SMOOTHNESS_GRID
    ),
    "submit_knn_smote": Workflow(with_class_balancing(STANDARDIZED_RECIPE), KNN_GRID),
    "submit_naive_bayes_pca_smote": Workflow(
        with_class_balancing(PCA_RECIPE), SMOOTHNESS_GRID
    ),
    "submit_knn_pca_smote": Workflow(
        with_class_balancing(PCA_RECIPE), SHORT_KNN_GRID, folds=3
    ),
    "submit_svm_pca_smote": Workflow(with_class_balancing(PCA_RECIPE), SVM_GRID),
}

# Workflow whose fitted model is frozen for online scoring.
LIVE_WORKFLOW = Workflow(
    ENCODED_RECIPE, Grid.of(Logistic(penalty=10**-2.5, mixture=0.5))
)
