"""Predict a service row's patient cost from its code, state and submitted charge.

The model is a gradient-boosted tree ensemble (Spark ML), trained on
three inputs only: the code (as the median training cost of that code, with the overall
median for unseen codes), the state (indexed, unseen states get their own index) and the
log of the submitted charge. Two simple rules are fitted alongside: the code's mean and
median training cost. A validation slice of the training rows picks whichever of the three
has the lowest mean absolute error, so the chosen predictor is never worse than the plain
per-code mean on data like the training data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.schema import ALLOWED, CHARGE, CODE, PAYMENT, SRC_LINE, STATE
from carecost.session import checkpoint_dir

# Training rows that one task holds at most, at some 220 bytes each while the trees grow.
TASK_ROWS = 250_000


def _code_stats(train: DataFrame) -> DataFrame:
    return train.groupBy(CODE).agg(
        F.avg("label").alias("code_mean"),
        F.percentile_approx("label", 0.5, 10_000).alias("code_median"),
        F.percentile_approx("log_charge", 0.5, 10_000).alias("code_log_charge"),
    )


def _with_code_stats(df: DataFrame, stats: DataFrame, overall: tuple[float, float, float]) -> DataFrame:
    joined = df.join(stats, CODE, "left")
    median = F.coalesce("code_median", F.lit(overall[1]))
    return joined.select(
        *df.columns,
        F.coalesce("code_mean", F.lit(overall[0])).alias("code_mean"),
        median.alias("code_median"),
        (F.col("log_charge") - F.coalesce("code_log_charge", F.lit(overall[2]))).alias("rel_charge"),
    )


def _spread(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with its ``rows`` dealt over as many tasks as they need; a small one stays as it is."""
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def _mean_errors(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean absolute error of each predictor column, in one pass."""
    return df.agg(*[F.avg(F.abs(F.col(c) - F.col("label"))).alias(c) for c in columns]).first().asDict()


def predict_patient_cost(rows: DataFrame, holdout_mod: int = 10, seed: int = 11,
                         max_iter: int = 20, max_depth: int = 4) -> DataFrame:
    """Train on rows whose ``src_line`` is not divisible by ``holdout_mod`` and score the rest.

    Returns ``src_line``, ``label`` (allowed minus payment) and ``predicted`` for every
    held-out row, repeated rows included. The boosted trees learn the cost relative to the
    code's median from the charge relative to the code's median charge and the state, which
    keeps one model valid across codes whose prices differ by orders of magnitude.
    """
    data = rows.select(SRC_LINE, CODE, STATE, CHARGE,
                       (F.col(ALLOWED) - F.col(PAYMENT)).alias("label"))
    # Read many times by the fits, so the cleaned columns are stored once.
    checkpoint_dir(rows.sparkSession)
    data = data.withColumn("log_charge", F.log(F.greatest(F.col(CHARGE), F.lit(0.01)))).checkpoint()
    held = data.where(F.col(SRC_LINE) % holdout_mod == 0)
    train = data.where(F.col(SRC_LINE) % holdout_mod != 0)

    # Validation slice of the training rows, chosen by a hash of the row position.
    is_val = (F.abs(F.xxhash64(SRC_LINE)) % 5) == 0
    fit_rows, val_rows = train.where(~is_val), train.where(is_val)

    def fit_and_score(fit: DataFrame, target: DataFrame) -> DataFrame:
        stats = _code_stats(fit)
        row = fit.agg(F.avg("label"), F.percentile_approx("label", 0.5, 10_000),
                      F.percentile_approx("log_charge", 0.5, 10_000), F.count(F.lit(1))).first()
        overall = (float(row[0] or 0.0), float(row[1] or 0.0), float(row[2] or 0.0))
        fit_x = _with_code_stats(fit, stats, overall)
        fit_x = fit_x.where(F.col("code_median") != 0).withColumn(
            "rel_label", F.col("label") / F.col("code_median"))
        fit_x = _spread(fit_x.select("rel_charge", STATE, "rel_label"), row[3])
        indexer = StringIndexer(inputCol=STATE, outputCol="state_ix", handleInvalid="keep")
        assembler = VectorAssembler(inputCols=["rel_charge", "state_ix"], outputCol="features")
        gbt = GBTRegressor(featuresCol="features", labelCol="rel_label", predictionCol="rel_pred",
                           maxIter=max_iter, maxDepth=max_depth, maxBins=128, seed=seed)
        model = Pipeline(stages=[indexer, assembler, gbt]).fit(fit_x)
        scored = model.transform(_with_code_stats(target, stats, overall))
        return scored.withColumn("gbt", F.col("rel_pred") * F.col("code_median"))

    scored_val = fit_and_score(fit_rows, val_rows)
    errors = _mean_errors(scored_val, ["gbt", "code_median", "code_mean"])
    best = min(errors, key=lambda c: float("inf") if errors[c] is None else errors[c])
    scored_held = fit_and_score(train, held)
    return scored_held.select(SRC_LINE, "label", F.col(best).alias("predicted"))
