"""End-to-end workflow tests: custom schemas, persistence, leakage, degenerate data and tuning."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr

from grantcast.conventions import UnfitDataError
from grantcast.functions.state import create_small_df
from grantcast.models.bayes import KernelBayes
from grantcast.models.forest import Forest
from grantcast.models.knn import NearestNeighbors
from grantcast.models.logistic import IndicatorLogistic, Logistic
from grantcast.models.svm import LinearSvm
from grantcast.operators import roles
from grantcast.plans import catalog
from grantcast.plans.grid import Grid
from grantcast.plans.persistence import load_workflow, save_workflow
from grantcast.plans.resamples import Resamples
from grantcast.plans.tuning import TuningResults, score_out_of_fold
from grantcast.plans.workflow import Workflow
from grantcast.sources.csv_files import read_csv_table
from tests import brute_force
from tests.support import to_pandas

MODELS = [
    Logistic(0.01, 0.5),
    LinearSvm(),
    KernelBayes(),
    NearestNeighbors(),
    Forest(2, trees=16),
]


@pytest.fixture
def requests(spark, random):
    a, b = random.integers(12, size=(2, 400))
    outcomes = random.random(400) < brute_force.sigmoid(a / 3 - b % 3)
    rows = zip(range(400), outcomes.astype(int), a, [None, *b[1:]])
    return create_small_df(
        spark, rows, "row_id bigint, outcome int, a bigint, b bigint"
    )


def name_of(model):
    return type(model).__name__


@pytest.mark.parametrize("model", [IndicatorLogistic(), *MODELS], ids=name_of)
def test_save_and_load_preserves_predictions(spark, requests, tmp_path, model):
    recipe = (
        catalog.INDICATOR_RECIPE
        if isinstance(model, IndicatorLogistic)
        else catalog.PCA_RECIPE
    )
    fitted = Workflow(recipe, Grid.of(model)).fit(requests)
    save_workflow(spark, fitted, str(tmp_path))
    loaded = load_workflow(spark, str(tmp_path))
    expected, actual = (
        to_pandas(workflow.predict(requests), "row_id") for workflow in (fitted, loaded)
    )
    assert expected.equals(actual)
    assert brute_force.auc(actual.pred_1.to_numpy(), actual.outcome.to_numpy()) > 0.7


@pytest.mark.parametrize("model", MODELS, ids=name_of)
def test_uninformative_predictors_give_constant_probability(spark, model):
    df = spark.range(8).selectExpr(
        "id AS row_id", "int(id % 4 > 0) AS outcome", "7L AS a", "bigint(NULL) AS b"
    )
    predictions_df = Workflow(catalog.PCA_RECIPE, Grid.of(model)).fit(df).predict(df)
    (probability,) = {row.pred_1 for row in predictions_df.collect()}
    assert probability == pytest.approx(0.75, abs=0.15)


def test_out_of_fold_scores_have_no_target_leakage(requests):
    flipped_df = requests.withColumn(
        "outcome", expr("IF(row_id % 5 = 0, 1 - outcome, outcome)")
    )

    def compute_scores(df):
        prepared = catalog.with_class_balancing(catalog.PCA_RECIPE).prepare(
            Resamples.dealt(df, 5)
        )
        return np.stack(
            to_pandas(score_out_of_fold(prepared, [Logistic()]), "row_id").scores
        )

    before = compute_scores(requests)
    after = compute_scores(flipped_df)
    assert len(before) == 400
    assert_allclose(before[::5], after[::5], atol=1e-12)
    assert np.abs(before[1::5] - after[1::5]).max() > 0.01


@pytest.mark.parametrize("grid", [catalog.ELASTIC_NET_GRID, catalog.SMOOTHNESS_GRID])
def test_tuning_materializes_rows_without_per_fold_copies(requests, monkeypatch, grid):
    row_counts, df_class = [], type(requests)
    checkpoint = df_class.checkpoint
    persist = df_class.persist

    def spy_checkpoint(df):
        row_counts.append(df.count())
        return checkpoint(df)

    def spy_persist(blocks_df, storage_level):
        row_counts.append(
            blocks_df.selectExpr("sum(length(block) / width / 8)").first()[0]
        )
        return persist(blocks_df, storage_level)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(df_class, "persist", spy_persist)
    Workflow(catalog.ENCODED_RECIPE, grid).fit(requests)
    assert set(row_counts) == {400}


@pytest.mark.parametrize("job", ["submit_logistic", "submit_naive_bayes"])
def test_predictor_names_may_contain_special_characters(requests, job):
    renamed_df = requests.toDF("row_id", "outcome", "role family", "it's `a`.b")
    results = (
        catalog.SUBMISSIONS[job].fit(df).predict(df) for df in (requests, renamed_df)
    )
    assert_allclose(*(to_pandas(result, "row_id").pred_1 for result in results))


def test_every_training_split_requires_both_classes(requests):
    single_denial_df = requests.withColumn("outcome", expr("int(row_id > 0)"))
    with pytest.raises(UnfitDataError, match="outside fold"):
        catalog.SUBMISSIONS["submit_elastic_net"].fit(single_denial_df)


def test_workflow_fits_csv_with_arbitrary_schema(spark, tmp_path):
    lines = ["ACTION,team,grade"] + [
        "1,red,1.0",
        "1,red,1",
        "1,red,NA",
        "0,red,1",
        "9,red,1",
    ] * 5
    lines += ["0,blue,2.5", "0,blue,2.5", "0,blue,2.5", "1,blue,2.5"] * 5
    (tmp_path / "train.csv").write_text("\n".join(lines))
    df = roles.as_training_table(
        read_csv_table(spark, str(tmp_path / "train.csv")), "ACTION"
    )
    assert roles.get_numeric_predictors(df) == ["grade"]
    assert roles.get_nominal_predictors(df) == ["team"]
    df = roles.as_categories(df, ["team", "grade"])
    fitted = catalog.SUBMISSIONS["submit_logistic"].fit(df)
    assert fitted.recipe.pools[0]["grade"].levels == ["1", "2.5"]
    scored = to_pandas(fitted.classify(df), "row_id")
    # A missing grade is encoded as all-zero indicators, so it is treated as the baseline level.
    assert_allclose(scored.pred_1.iloc[[0, 2, -1]], [0.75, 0.75, 0.25], atol=1e-4)
    assert list(scored.pred_class.iloc[[0, -1]]) == [1, 0]


def test_catalog_grids_contain_expected_candidates(spark):
    assert catalog.FOREST_GRID.rows()[3:7] == [
        (4, 7, 2),
        (5, 9, 2),
        (6, 1, 11),
        (7, 3, 11),
    ]
    assert sorted({model.min_n for model in catalog.FOREST_GRID.candidates}) == [
        2,
        11,
        21,
        30,
        40,
    ]
    assert catalog.SHORT_KNN_GRID.table(spark).collect() == [(1, 1), (2, 5), (3, 10)]


def test_tuning_selects_first_candidate_on_tie():
    grid = Grid.of(NearestNeighbors(), neighbors=[1, 2, 3, 4])
    fold_aucs = [(None, None), (0.5, 0.75), (0.75, None), (0.5, 1.0 + 1e-12)]
    aucs = {
        model: dict(enumerate(pair, 1))
        for model, pair in zip(grid.candidates, fold_aucs)
    }
    assert TuningResults(grid, {1: 9, 2: 9}, aucs).best.neighbors == 3
