"""Per-device anomaly scoring using the Mahalanobis distance over the five measures.

Each model is a row of scalar columns: the means ``mean_i``, the covariances ``cov_i_j`` and the
Cholesky factor ``root_i_j``, where ``i`` and ``j`` index the measures. Fitting and scoring use
only column expressions, so they scale to any number of models and need no Python UDFs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from airledger.schemas import MEASURES
from airledger.session import materialize

DEVICE, FLEET = "DEVICE", "FLEET"

# Added to every variance to keep the covariance matrix invertible when a signal is constant.
RIDGE = 0.01

_FEATURE_NAMES = list(MEASURES)
_FEATURE_INDICES = range(len(_FEATURE_NAMES))
_LOWER_TRIANGLE_INDICES = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]


def fit_models(readings: DataFrame, min_readings: int) -> DataFrame:
    """Fit a model per device with enough valid readings, plus a fleet model for non-empty input.

    Fleet moments are pooled from the per-device moments, so the readings are scanned only once.
    """
    device_moments = materialize(
        readings.groupBy("device_id").agg(
            F.expr("count(*) AS readings"),
            *(
                F.expr(f"avg({_FEATURE_NAMES[i]}) AS mean_{i}")
                for i in _FEATURE_INDICES
            ),
            *(
                F.expr(
                    f"covar_pop({_FEATURE_NAMES[i]}, {_FEATURE_NAMES[j]}) AS cov_{i}_{j}"
                )
                for i, j in _LOWER_TRIANGLE_INDICES
            ),
        )
    )

    def pooled_mean(expr: str) -> str:
        return f"(sum(readings * ({expr})) / sum(readings))"

    def pooled_covariance(i: int, j: int) -> str:
        second_moment = pooled_mean(f"cov_{i}_{j} + mean_{i} * mean_{j}")
        return (
            f"{second_moment} - {pooled_mean(f'mean_{i}')} * {pooled_mean(f'mean_{j}')}"
        )

    fleet_moments = device_moments.selectExpr(
        "string(NULL) AS device_id",
        "sum(readings) AS total",
        *(pooled_mean(f"mean_{i}") for i in _FEATURE_INDICES),
        *(pooled_covariance(i, j) for i, j in _LOWER_TRIANGLE_INDICES),
    )
    moments = device_moments.filter(col("readings") >= min_readings).union(
        fleet_moments.filter("total > 0")
    )
    scope_expr = f"IF(device_id IS NULL, '{FLEET}', '{DEVICE}') AS model_scope"
    return moments.selectExpr(
        "*",
        scope_expr,
        *(_cholesky_entry_expr(i, j) for i, j in _LOWER_TRIANGLE_INDICES),
    )


def score_readings(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model_scope`` and ``learned_score``. Devices without a model use the fleet model."""
    param_columns = [
        *(f"mean_{i}" for i in _FEATURE_INDICES),
        *(f"root_{i}_{j}" for i, j in _LOWER_TRIANGLE_INDICES),
    ]
    model_structs = models.selectExpr(
        "device_id", f"struct({', '.join(param_columns)}) AS own"
    )
    fleet_model = model_structs.filter("device_id IS NULL").select("own").scalar()
    squared_distance = " + ".join(f"z_{i} * z_{i}" for i in _FEATURE_INDICES)
    return (
        readings.join(model_structs, "device_id", "left")
        .withColumn("model", coalesce("own", fleet_model))
        .selectExpr("*", *map(_whitened_coordinate_expr, _FEATURE_INDICES))
        .selectExpr(
            *readings.columns,
            f"IF(own IS NULL, '{FLEET}', '{DEVICE}') AS model_scope",
            f"sqrt({squared_distance}) AS learned_score",
        )
    )


def _cholesky_entry_expr(i: int, j: int) -> str:
    """Build the SQL for entry ``(i, j)`` of the Cholesky factor from the preceding entries."""
    residual_cov = f"cov_{i}_{j}" + "".join(
        f" - root_{i}_{k} * root_{j}_{k}" for k in range(j)
    )
    entry = (
        f"sqrt({residual_cov} + {RIDGE}D)"
        if i == j
        else f"({residual_cov}) / root_{j}_{j}"
    )
    return f"{entry} AS root_{i}_{j}"


def _whitened_coordinate_expr(i: int) -> str:
    """Build the SQL for coordinate ``i`` of the whitened reading using forward substitution."""
    solved_terms = "".join(f" - model.root_{i}_{k} * z_{k}" for k in range(i))
    return f"({_FEATURE_NAMES[i]} - model.mean_{i}{solved_terms}) / model.root_{i}_{i} AS z_{i}"
