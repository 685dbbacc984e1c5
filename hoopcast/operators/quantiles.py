"""Order statistics for a few very large groups, such as leagues, without a single-task sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
)

from hoopcast.functions.common import magnitude_bucket, sum_columns
from hoopcast.operators.rows import explode_named_rows

BUCKET_RESOLUTION = 4096
SKETCH_ACCURACY = 4000


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    get_positions: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the values at the given zero-based positions in each group's sort order.

    `df` must have a `value`, its frequency as `weight`, and a `bucket` that is non-decreasing in
    the value. `get_positions` computes the positions from a group's size. A histogram locates the
    bucket containing each position, and only the values in those buckets are ranked.

    Returns the keys, `size`, `position_no` and `value`; an out-of-range position yields no row.
    """

    def sum_preceding_weights(
        partition_columns: Sequence[str], order_column: str
    ) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return F.sum("weight").over(window) - col("weight")

    def contains_position(position_column: str) -> Column:
        return (col(position_column) - col("before")).between(0, col("weight") - 1)

    histogram = (
        df.groupBy(*keys, "bucket")
        .agg(*sum_columns("weight"))
        .withColumn("before", sum_preceding_weights(keys, "bucket"))
        .withColumn("size", F.sum("weight").over(Window.partitionBy(*keys)))
    )
    exploded_positions = posexplode(array(*get_positions(col("size")))).alias(
        "position_no", "position"
    )
    target_columns = [*keys, "bucket", "size", "position_no", "offset"]
    targets = (
        histogram.select("*", exploded_positions)
        .filter(contains_position("position"))
        .withColumn("offset", col("position") - col("before"))
        .select(target_columns)
    )
    # There is only one target per group and position, so broadcast them to avoid shuffling `df`.
    candidates = df.join(broadcast(targets), [*keys, "bucket"]).groupBy(
        *target_columns, "value"
    )
    ranked = candidates.agg(*sum_columns("weight")).withColumn(
        "before", sum_preceding_weights(target_columns, "value")
    )
    return ranked.filter(contains_position("offset")).select(
        *keys, "size", "position_no", "value"
    )


def unpivot_with_unit_weights(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_column: str
) -> DataFrame:
    """Unpivot `columns` into rows of the keys, `name_column`, `value` and a `weight` of 1."""
    values = {column: {"value": col(column).cast("double")} for column in columns}
    return df.select(
        *keys, explode_named_rows(name_column, values), lit(1).alias("weight")
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_column: str
) -> DataFrame:
    """Count each distinct `value`, including null, per group and column.

    The count is returned in `weight` and the source column's name in `name_column`.
    """
    unpivoted = unpivot_with_unit_weights(df, keys, columns, name_column)
    return unpivoted.groupBy(*keys, name_column, "value").agg(
        count("*").alias("weight")
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of weighted values, one column per named quantile."""

    def get_bounding_positions(size: Column) -> list[Column]:
        positions = (probability * (size - 1) for probability in quantiles.values())
        return [
            round_fn(position) for position in positions for round_fn in (floor, ceil)
        ]

    def interpolate(index: int, probability: float) -> Column:
        lower, upper = (
            F.max(when(col("position_no") == 2 * index + offset, col("value")))
            for offset in (0, 1)
        )
        position = probability * (F.max("size") - 1)
        return lower + (position - floor(position)) * (upper - lower)

    non_null_counts = counts.filter(col("value").isNotNull())
    bucketed = non_null_counts.withColumn(
        "bucket", magnitude_bucket(col("value"), BUCKET_RESOLUTION)
    )
    quantile_columns = [
        interpolate(index, probability).alias(name)
        for index, (name, probability) in enumerate(quantiles.items())
    ]
    return (
        get_values_at_positions(bucketed, keys, get_bounding_positions)
        .groupBy(*keys)
        .agg(*quantile_columns)
    )


def approximate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per league and feature in one pass.

    The relative rank error is 1/`SKETCH_ACCURACY`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = df.groupBy("league").agg(
        *(count(name).alias(f"{name}_count") for name in features),
        *(
            percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(name)
            for name in features
        ),
    )
    per_feature = {
        name: {"value_count": col(f"{name}_count"), "estimates": col(name)}
        for name in features
    }
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        sketches.select("league", explode_named_rows("feature_name", per_feature))
        .select("*", exploded_estimates.alias("percent_point", "estimate"))
        .select("league", "feature_name", "percent_point", "value_count", "estimate")
        .withColumn("estimate", col("estimate").cast("double"))
    )
