"""Test that a solver pass bounds worker memory and leaves the session config unchanged."""

import numpy as np

from grantcast.operators.iteration import run_solvers

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_run_solvers_limits_batch_size_and_restores_config(spark):
    def single_pass_solver():
        return (yield None)

    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    solutions = run_solvers(
        spark.range(0, 200_000, 1, 1).selectExpr("0 AS split"),
        200_000,
        lambda _, batch: np.ones((len(batch), 16)),
        lambda block, _: [(block.ctypes.data, block.nbytes)],
        {(0, "only"): single_pass_solver()},
    )
    # Blocks from the same batch are contiguous in worker memory.
    addresses, sizes = np.array(solutions[0, "only"]).T
    batch_ids = np.cumsum(addresses != np.roll(addresses + sizes, 1))
    assert (
        sizes.sum() == 200_000 * 16 * 8
        and np.bincount(batch_ids, sizes).max() < 8_000_000
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
