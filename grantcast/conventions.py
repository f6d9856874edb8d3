"""Column naming conventions and constants shared across the package.

DataFrames passed between operators use these columns:

``row_id``    BIGINT, the unique key of a training row.
``outcome``   INT, 1 for granted and 0 for denied. Rows with any other value are unlabelled.
``fold``      INT, the 1-based cross-validation fold in which the row is held out.
``split``     INT, the fit that a row belongs to. Split ``f`` trains on all folds except ``f``, and
              ``FULL_SPLIT`` trains on every row. Stacking the splits in one table lets a single
              Spark job process every fold.
``features``  ARRAY<DOUBLE>, the model inputs.
``synthetic`` BOOLEAN, true for rows added by class balancing. These rows get their own row ids.
``config``    INT, the 1-based index of a candidate in its hyperparameter grid.
``scores``    ARRAY<DOUBLE>, the row's score from each candidate in the grid, in ``config`` order.
"""

PREDICTORS = (
    "resource_id",
    "manager_id",
    "division_id",
    "unit_id",
    "dept_id",
    "title_id",
    "profile_id",
    "family_id",
    "job_code",
)

MEASURES = (
    "tenure_days",
    "role_days",
    "team_size",
    "grants_held",
    "active_hours",
    "peer_share",
    "sensitivity",
    "prior_denials",
    "review_epoch",
)

FULL_SPLIT = 0

# Minimum fraction of a predictor's rows that a code needs to avoid being pooled as rare.
COARSE_POOLING_THRESHOLD = 0.01
FINE_POOLING_THRESHOLD = 0.001

# Minimum fraction of the variance that the retained principal components must explain.
EXPLAINED_VARIANCE_THRESHOLD = 0.9

# Every random value is a hash of this seed and the row key, so task retries are deterministic.
DEFAULT_SEED = 20240101


class UnfitDataError(ValueError):
    """Raised when the input cannot support the requested fit, e.g. because a class is missing."""
