"""Tests for approximate ROC AUC and calibration of logged predictions."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.jobs import assessment, assessment_sql
from tests import brute_force
from tests.support import to_pandas


def test_approx_roc_auc(tables):
    keys = list(assessment.CANDIDATE_FOLD)
    result = tables.result(assessment.approx_roc_auc, *keys).set_index(keys)
    exact = to_pandas(tables.sql(assessment_sql.FOLD_AUCS), *keys).set_index(keys)
    assert_array_equal(
        result[["positives", "negatives"]], exact[["positives", "negatives"]]
    )
    assert_array_equal(result.roc_auc.isna(), exact.roc_auc.isna())
    log = (
        to_pandas(tables.arrow("assessment_log"))
        .drop_duplicates()
        .dropna(subset="pred_1")
    )
    for key, rows in log.groupby(keys):
        diffs = np.abs(
            np.subtract.outer(*(rows.pred_1[rows.outcome == y].values for y in (0, 1)))
        )
        if diffs.size:
            near_tie_rate = np.mean((diffs > 0) & (diffs < 0.0001))
            assert (
                abs(result.roc_auc[key] - exact.roc_auc[key])
                <= near_tie_rate / 2 + 1e-12
            )


def test_margin_calibration(tables):
    result = tables.result(assessment.margin_calibration).set_index(
        ["run_id", "config"]
    )
    log = to_pandas(tables.arrow("assessment_log")).drop_duplicates()
    groups = log[log.outcome.isin([0, 1]) & np.isfinite(log.margin)].groupby(
        ["run_id", "config"]
    )
    assert len(result) == len(groups)
    for key, rows in groups:
        expected = brute_force.fit_sigmoid(
            rows.margin.to_numpy(), rows.outcome.to_numpy(int)
        )
        assert_allclose(result.loc[key], [len(rows), *expected], atol=1e-6)
