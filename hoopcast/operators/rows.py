"""Generic DataFrame reshaping and deduplication helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumns`, Spark inlines an expression into every filter and join condition that
    references it. Generator output is not inlined.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def explode_named_rows(
    name_column: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per entry: its `name_column` and its columns."""
    structs = [
        struct(
            lit(name).alias(name_column),
            *(value.alias(key) for key, value in columns.items()),
        )
        for name, columns in rows.items()
    ]
    return inline(array(*structs))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`, aggregating map-side before the shuffle."""
    return _select_row_per_key(rows, keys, min_by, order_by, ())


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`.

    `aggregates` are computed over all of a key's rows and replace columns of the same name.
    """
    return _select_row_per_key(rows, keys, max_by, order_by, aggregates)


def _select_row_per_key(rows, keys, agg_fn, order_by, aggregates) -> DataFrame:
    value_columns = [
        column for column in rows.columns if column not in (*keys, *aggregates)
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_columns), struct(*order_by)).alias("picked"),
        *(aggregates[name].alias(name) for name in aggregates),
    )
    return deduplicated.select(*keys, "picked.*", *aggregates)
