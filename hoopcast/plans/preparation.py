"""Jobs that preprocess matchups for training: imputation, scaling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.operators import scaling, splits
from hoopcast.plans import inputs
from hoopcast.schemas import FEATURES
from hoopcast.sources.reports import write_report
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables

PAST_STAGE = 1
UPCOMING_STAGE = 2


def impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing features with their league's exact median, and report which had nulls.

    `filled_count` is the number of values imputed in a row. A feature that is entirely null stays
    null.
    """
    double_columns = [col(feature).cast("double") for feature in FEATURES]
    features = inputs.features(Tables(spark, data_dir))
    features = materialize(features.select("league", "id", *double_columns))

    features_with_nulls = scaling.profile_features(features, FEATURES).filter(
        col("null_count") > 0
    )
    is_all_null = col("min_value").isNull().alias("without_values")
    null_report = write_report(
        Folder.output(spark, out_dir),
        "features_with_nulls",
        features_with_nulls.select("league", "feature_name", "null_count", is_all_null),
    )
    return scaling.fill_with_medians(
        features, sorted({row["feature_name"] for row in null_report})
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mean-impute and standardise features per league, saving the parameters to `scaling/`.

    Non-constant features get mean 0 and population standard deviation 1; imputed values become 0.
    """
    features = inputs.features(Tables(spark, data_dir))
    features = materialize(features.select("league", "id", *FEATURES))
    return _fit_and_standardize(features, features, Folder.output(spark, out_dir))


def standardize_new_matchups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the upcoming tournament's matchups with parameters fitted on past matchups.

    Means and standard deviations are fitted on stage 1 only, saved to `scaling/`, and read back to
    transform stage 2.
    """
    features = inputs.features(Tables(spark, data_dir))
    past, upcoming = (
        features.filter(col("stage") == stage) for stage in (PAST_STAGE, UPCOMING_STAGE)
    )
    return _fit_and_standardize(upcoming, past, Folder.output(spark, out_dir))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of the labelled matchups, without stratification.

    The split is based on a hash of the id, so it is independent of row order and partitioning.
    """
    return splits.random_split(_examples(Tables(spark, data_dir)))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible 20% of each class, so both splits have the same class distribution.

    The fraction is exact to the row, per league and result.
    """
    return splits.stratified_split(materialize(_examples(Tables(spark, data_dir))))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled matchups to five shuffled, stratified folds.

    The assignment is deterministic. Within each league and result, fold sizes differ by at most one.
    """
    return splits.stratified_folds(materialize(_examples(Tables(spark, data_dir))))


def _fit_and_standardize(
    rows: DataFrame, training_rows: DataFrame, out: Folder
) -> DataFrame:
    scaling_params = (out / "scaling").write_table(
        scaling.fit_scaling(training_rows, FEATURES)
    )
    return scaling.standardize(
        rows.select("league", "id", *FEATURES), scaling_params, FEATURES
    )


def _examples(tables: Tables) -> DataFrame:
    labelled = inputs.load_labelled_features(tables).filter(col("result").isNotNull())
    return labelled.select("league", "id", "result")
