"""Evaluation metrics for predicted probabilities, computed for any number of groups at once.

The functions take outcome counts: rows with a `pred` and the number of `wins` and `losses` observed
for it. Ranking by `pred` runs in two stages, within narrow buckets and then across bucket totals,
so it tolerates skewed group sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from hoopcast.functions.common import coalesce_zero, sum_columns
from hoopcast.functions.probability import (
    odds_bucket,
    predicted_class,
    negative_log_likelihood,
)
from hoopcast.operators.rows import explode_named_rows
from hoopcast.sources.storage import materialize

FINE_RESOLUTION = 2048
COARSE_RESOLUTION = 128
AUC_TOLERANCE = 0.005


def to_outcome_counts(predictions: DataFrame) -> DataFrame:
    """Convert rows with `pred` and `result` to outcome counts, dropping null results."""
    result = col("result")
    return predictions.filter(result.isNotNull()).withColumns(
        {"wins": result, "losses": 1 - result}
    )


def summed_log_loss() -> Column:
    pred = col("pred")
    return F.sum(
        col("wins") * negative_log_likelihood(pred)
        + col("losses") * negative_log_likelihood(1 - pred)
    )


def summed_squared_error() -> Column:
    pred = col("pred")
    return F.sum(col("wins") * (1 - pred) * (1 - pred) + col("losses") * pred * pred)


def row_count() -> Column:
    return F.sum("wins") + F.sum("losses")


def compute_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `row_count`, `accuracy`, `log_loss` and exact `roc_auc` (ties count half) per group."""
    is_predicted_win = predicted_class(col("pred")) == 1
    buckets = (
        _with_cumulative_losses(
            _aggregate_by_pred(counts, keys), [*keys, "bucket"], "pred"
        )
        .groupBy(*keys, "bucket")
        .agg(
            *sum_columns("wins", "losses"),
            F.sum(col("wins") * (col("below") + col("losses") / 2)).alias(
                "ordered_inside"
            ),
            F.sum(when(is_predicted_win, col("wins")).otherwise(col("losses"))).alias(
                "correct"
            ),
            summed_log_loss().alias("loss"),
        )
    )
    concordant_pairs = F.sum(col("ordered_inside") + col("wins") * col("below"))
    return (
        _with_cumulative_losses(buckets, keys, "bucket")
        .groupBy(*keys)
        .agg(
            row_count().alias("row_count"),
            (F.sum("correct") / row_count()).alias("accuracy"),
            (F.sum("loss") / row_count()).alias("log_loss"),
            _pair_fraction(concordant_pairs).alias("roc_auc"),
        )
    )


def approximate_auc(
    counts: DataFrame, keys: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Compute `positives`, `negatives` and an `auc_estimate` accurate to `tolerance` per group.

    A coarse histogram loses only the order of pairs within a bucket, which bounds the error.
    Groups whose error bound exceeds the tolerance fall back to the exact AUC.
    """
    bucket = odds_bucket(col("pred"), COARSE_RESOLUTION).alias("bucket")
    buckets = counts.groupBy(*keys, bucket).agg(
        *sum_columns("wins", "losses"), (F.min("pred") < F.max("pred")).alias("mixed")
    )
    half_bucket_pairs = col("wins") * (col("losses") / 2)
    concordant_pairs = F.sum(col("wins") * col("below") + half_bucket_pairs)
    error_bound = _pair_fraction(F.sum(when(col("mixed"), half_bucket_pairs)))
    estimates = materialize(
        _with_cumulative_losses(buckets, keys, "bucket")
        .groupBy(*keys)
        .agg(
            F.sum("wins").alias("positives"),
            F.sum("losses").alias("negatives"),
            _pair_fraction(concordant_pairs).alias("auc_estimate"),
            (error_bound > tolerance).alias("doubtful"),
        )
    )

    fallback_groups = estimates.filter("doubtful")
    if not fallback_groups.isEmpty():
        exact_metrics = compute_metrics(
            counts.join(fallback_groups, list(keys), "left_semi"), keys
        )
        estimates = estimates.join(exact_metrics, list(keys), "left")
        estimates = estimates.withColumn(
            "auc_estimate", coalesce("roc_auc", "auc_estimate")
        )
    return estimates.select(*keys, "positives", "negatives", "auc_estimate")


def compute_roc_curve(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC points per group with both classes: the origin, then each distinct `pred`, descending."""
    points = _aggregate_by_pred(counts, keys).withColumn("points", lit(1))
    count_columns = ["points", "wins", "losses"]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        points.groupBy(*keys, "bucket")
        .agg(*sum_columns(*count_columns))
        .select(
            *keys,
            "bucket",
            *(
                coalesce_zero(F.sum(name).over(preceding_window)).alias(f"start_{name}")
                for name in count_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"all_{name}")
                for name in ("wins", "losses")
            ),
        )
        .filter((col("all_wins") > 0) & (col("all_losses") > 0))
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(desc("pred"))
    cumulative_counts = points.join(bucket_offsets, [*keys, "bucket"]).withColumns(
        {
            name: col(f"start_{name}") + F.sum(name).over(bucket_window)
            for name in count_columns
        }
    )

    origin = _roc_point(
        lit(0).cast("bigint"), lit(None).cast("double"), lit(0.0), lit(0.0)
    )
    point = _roc_point(
        col("points"),
        col("pred"),
        col("losses") / col("all_losses"),
        col("wins") / col("all_wins"),
    )
    with_origin = when(col("points") == 1, array(origin, point)).otherwise(array(point))
    return cumulative_counts.select(*keys, inline(with_origin))


def compute_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class, with macro and weighted averages."""
    pred_class = predicted_class(col("pred"))
    confusion = counts.groupBy(*keys).agg(
        F.sum(col("losses") * (1 - pred_class)).alias("correct_0"),
        F.sum(col("wins") * pred_class).alias("correct_1"),
        F.sum("losses").alias("support_0"),
        F.sum("wins").alias("support_1"),
    )

    def class_metrics(label: int) -> dict[str, Column]:
        correct = col(f"correct_{label}")
        support = col(f"support_{label}")
        predicted_count = (
            correct + col(f"support_{1 - label}") - col(f"correct_{1 - label}")
        )
        return {
            "precision_score": coalesce_zero(try_divide(correct, predicted_count)),
            "recall_score": coalesce_zero(try_divide(correct, support)),
            "f1_score": coalesce_zero(
                try_divide(2 * correct, predicted_count + support)
            ),
            "support": support,
        }

    class_0 = class_metrics(0)
    class_1 = class_metrics(1)
    total_support = class_0["support"] + class_1["support"]

    def average_metrics(weight_1: Column) -> dict[str, Column]:
        weight_0 = 1 - weight_1
        scores = {
            name: weight_0 * class_0[name] + weight_1 * class_1[name]
            for name in class_0
        }
        return scores | {"support": total_support}

    report_rows = {
        "class_0": class_0,
        "class_1": class_1,
        "macro": average_metrics(lit(0.5)),
        "weighted": average_metrics(class_1["support"] / total_support),
    }
    return confusion.select(*keys, explode_named_rows("report_line", report_rows))


def compute_calibration(
    counts: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean prediction, observed win rate and Brier score per group and `pred` bin."""
    bin_no = least(floor(col("pred") * bins), lit(bins - 1)).cast("int")
    expected_wins = F.sum(col("pred") * (col("wins") + col("losses")))
    return counts.groupBy(*keys, bin_no.alias("bin_no")).agg(
        row_count().alias("graded"),
        (expected_wins / row_count()).alias("mean_pred"),
        (F.sum("wins") / row_count()).alias("win_rate"),
        (summed_squared_error() / row_count()).alias("brier"),
    )


def _aggregate_by_pred(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_by_pred = counts.groupBy(*keys, "pred").agg(*sum_columns("wins", "losses"))
    return counts_by_pred.withColumn(
        "bucket", odds_bucket(col("pred"), FINE_RESOLUTION)
    )


def _with_cumulative_losses(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add `below`, the losses in preceding rows, as a double since count products can overflow bigint."""
    cumulative_losses = F.sum("losses").over(
        Window.partitionBy(*keys).orderBy(order_by)
    )
    return counts.withColumn(
        "below", (cumulative_losses - col("losses")).cast("double")
    )


def _pair_fraction(pairs: Column) -> Column:
    return try_divide(pairs, F.sum("wins").cast("double") * F.sum("losses"))


def _roc_point(point_no: Column, threshold: Column, fpr: Column, tpr: Column) -> Column:
    return struct(
        point_no.alias("point_no"),
        threshold.alias("threshold"),
        fpr.alias("fpr"),
        tpr.alias("tpr"),
    )
