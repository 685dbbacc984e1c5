"""Jobs that grade, publish and audit the probabilities submitted by forecasters."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.concurrency import run_concurrently
from hoopcast.operators import evaluation, forecasts
from hoopcast.plans import inputs
from hoopcast.sources.storage import Folder
from hoopcast.sources.submissions import write_league_submissions
from hoopcast.sources.tables import Tables, repartition_small_input

FORECASTER_KEYS = ["league", "forecaster"]


def grade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each submitted probability to a predicted class, and compare it with the outcome.

    Only valid probabilities with well-formed ids of pairs that played are graded. Resubmissions are
    not deduplicated. `result` is from the perspective of the first team in the id.
    """
    return inputs.load_graded_forecasts(Tables(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each forecaster by accuracy, log loss and exact ROC AUC.

    Returns one row per league and forecaster. `roc_auc` is null if only one class is present.
    """
    metrics = evaluation.compute_metrics(
        _load_forecast_counts(spark, data_dir), FORECASTER_KEYS
    )
    return metrics.withColumnRenamed("row_count", "graded")


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's full ROC curve.

    The origin is followed by one point per distinct probability, in descending order.
    """
    return evaluation.compute_roc_curve(
        _load_forecast_counts(spark, data_dir), FORECASTER_KEYS
    )


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forecaster's precision, recall, F1 and support per class, with averages.

    Returns four rows per league and forecaster: both classes, and the macro and weighted averages.
    """
    return evaluation.compute_classification_report(
        _load_forecast_counts(spark, data_dir), FORECASTER_KEYS
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's predicted probabilities with the observed win rates.

    Returns one row per league, forecaster and probability bin of width 0.1. With perfect
    calibration, `win_rate` equals `mean_pred`.
    """
    return evaluation.compute_calibration(
        _load_forecast_counts(spark, data_dir), FORECASTER_KEYS
    )


def approx_forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per forecaster and season from a histogram, to within 0.005.

    The error bound is derived from the histogram. Groups that might exceed the tolerance fall back
    to exact ranking.
    """
    return evaluation.approximate_auc(
        _load_forecast_counts(spark, data_dir), [*FORECASTER_KEYS, "season"]
    )


def publish_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each forecaster's probabilities, lower team id first, per league and combined.

    Rows with a malformed id or no valid probability go to `quarantine/`. A rerun overwrites all output.
    """
    out = Folder.output(spark, out_dir)
    submitted = repartition_small_input(Tables(spark, data_dir)["forecasts"], "row_no")
    latest = forecasts.get_latest_forecasts(submitted).select(
        "forecaster", "id", "league", "pred"
    )
    published, _ = run_concurrently(
        spark,
        lambda: (out / "published").write_table(latest),
        lambda: (out / "quarantine").write_table(
            forecasts.get_invalid_forecasts(submitted)
        ),
    )
    write_league_submissions(
        published.hint("rebalance", *FORECASTER_KEYS), out, "forecaster"
    )
    return published


def audit_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each submission's predictions per league, and validate it against the template.

    Returns one row per forecaster with counts of invalid probabilities and of unknown, duplicate
    and missing ids. Ids are compared as exact strings.
    """
    tables = Tables(spark, data_dir)
    return forecasts.audit_forecasts(tables["forecasts"], tables["submission_template"])


def _load_forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.to_outcome_counts(grade_forecasts(spark, data_dir))
