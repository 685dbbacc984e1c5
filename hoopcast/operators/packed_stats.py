"""Bit-packing of a team season's base statistics into one bigint to reduce shuffle size.

Rates take eight bytes each and don't compress, but they are ratios of small totals. Statistics
that don't round-trip exactly, such as those of a team with thousands of games, stay unpacked.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    rint,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from hoopcast.functions.common import coalesce_zero
from hoopcast.operators.rows import add_columns_evaluated_once
from hoopcast.operators.team_stats import RATE_COLUMNS
from hoopcast.schemas import TEAM_SEASON_KEYS

BIT_WIDTHS = {
    "games_played": 10,
    "win_pct": 10,
    "avg_points_scored": 17,
    "avg_points_allowed": 17,
    "seed_number": 8,
}
BASE_STATS = [*BIT_WIDTHS, "point_diff"]


def pack(stats: DataFrame) -> DataFrame:
    """Replace the `BASE_STATS` columns with bit-packed `totals` and a fallback struct, `whole`.

    `whole` holds the original values where packing is lossy and is null otherwise.
    """
    games_played = col("games_played").cast("double")
    values = {rate: col(rate) * games_played for rate in RATE_COLUMNS}
    values |= {
        "games_played": games_played,
        "seed_number": coalesce_zero(col("seed_number") + 1.0),
    }
    totals = lit(0).cast("bigint")
    for name, bits in reversed(BIT_WIDTHS.items()):
        field = rint(values[name]).try_cast("bigint").bitwiseAND(2**bits - 1)
        totals = shiftleft(totals, bits).bitwiseOR(field)

    original = struct(*BASE_STATS)
    restored = _restore_stats(col("totals"), stats)
    is_lossless = original == struct(
        *(restored[name].alias(name) for name in BASE_STATS)
    )
    packed = add_columns_evaluated_once(stats, totals=totals)
    return packed.withColumn("whole", when(~is_lossless, original)).drop(*BASE_STATS)


def unpack(
    get_packed_column: Callable[[str], Column], stats: DataFrame
) -> dict[str, Column]:
    """Return an expression for each statistic in `stats`, decoded from its packed form.

    `get_packed_column` resolves a column of `pack(stats)` by name.
    """
    fallback = get_packed_column("whole")
    restored = _restore_stats(get_packed_column("totals"), stats)

    def unpack_stat(name: str) -> Column:
        if name not in BASE_STATS:
            return get_packed_column(name)
        return when(fallback.isNull(), restored[name]).otherwise(fallback[name])

    return {
        name: unpack_stat(name)
        for name in stats.columns
        if name not in TEAM_SEASON_KEYS
    }


def _restore_stats(totals: Column, stats: DataFrame) -> dict[str, Column]:
    values, bit_offset = {}, 0
    for name, bits in BIT_WIDTHS.items():
        values[name] = shiftright(totals, bit_offset).bitwiseAND(2**bits - 1)
        bit_offset += bits
    values |= {
        rate: try_divide(values[rate], values["games_played"]) for rate in RATE_COLUMNS
    }
    values["point_diff"] = values["avg_points_scored"] - values["avg_points_allowed"]
    values["seed_number"] = when(values["seed_number"] > 0, values["seed_number"] - 1)
    return {
        name: value.try_cast(stats.schema[name].dataType)
        for name, value in values.items()
    }
