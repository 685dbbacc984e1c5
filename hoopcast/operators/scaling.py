"""Per-league feature imputation and standardisation.

Fitting returns a table with one row per league, which can be stored and applied to new data later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hoopcast.operators.quantiles import exact_quantiles, unpivot_with_unit_weights
from hoopcast.operators.rows import explode_named_rows

MIN_STDDEV = 1e-9


def fit_scaling(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("league",),
    fill: bool = True,
) -> DataFrame:
    """Compute each feature's mean (`_mean`) and population stddev (`_deviation`) per group.

    A constant feature gets a stddev of 1. With `fill`, the stddev is that of the column after
    mean imputation.
    """

    def compute_stddev(feature: str) -> Column:
        variance = var_pop(feature)
        if fill:
            variance = try_divide(variance * count(feature), count("*"))
        return when(sqrt(variance) >= MIN_STDDEV, sqrt(variance)).otherwise(1.0)

    return df.groupBy(*keys).agg(
        *(avg(feature).alias(f"{feature}_mean") for feature in features),
        *(
            compute_stddev(feature).alias(f"{feature}_deviation")
            for feature in features
        ),
    )


def standardize(
    df: DataFrame,
    scaling: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("league",),
    fill: bool = True,
) -> DataFrame:
    """Centre and scale the features. With `fill`, a null becomes 0 where a mean was fitted.

    `scaling` is broadcast: it has one row per league, fold or season, regardless of data size.
    """

    def scale_feature(feature: str) -> Column:
        mean = col(f"{feature}_mean")
        value = coalesce(feature, mean) if fill else col(feature)
        return (value - mean) / col(f"{feature}_deviation")

    joined = df.join(broadcast(scaling), list(keys), "left")
    return joined.withColumns({name: scale_feature(name) for name in features}).select(
        df.columns
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, minimum and maximum per league and feature."""
    aggregates = {
        feature: {
            "null_count": count_if(col(feature).isNull()),
            "min_value": F.min(feature).cast("double"),
            "max_value": F.max(feature).cast("double"),
        }
        for feature in features
    }
    return df.groupBy("league").agg(
        count("*").alias("row_count"), explode_named_rows("feature_name", aggregates)
    )


def fit_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact median per league, as `<feature>_median`."""
    keys = ["league", "feature_name"]
    # Feature values rarely repeat, so pre-aggregating them by value would shuffle most rows.
    unpivoted = unpivot_with_unit_weights(df, ["league"], features, "feature_name")
    medians = exact_quantiles(unpivoted, keys, {"median": 0.5})
    return medians.groupBy("league").agg(
        *(
            F.max(when(col("feature_name") == name, col("median"))).alias(
                f"{name}_median"
            )
            for name in features
        )
    )


def fill_with_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute null features with the league median and count the imputations in `filled_count`."""
    if not features:
        return df.withColumn("filled_count", lit(0))
    joined = df.join(broadcast(fit_medians(df, features)), "league", "left")
    imputed_columns = {name: coalesce(name, f"{name}_median") for name in features}
    imputed_flags = (
        col(name).isNull() & col(f"{name}_median").isNotNull() for name in features
    )
    imputed_columns["filled_count"] = sum(flag.cast("int") for flag in imputed_flags)
    return joined.withColumns(imputed_columns).select(*df.columns, "filled_count")
