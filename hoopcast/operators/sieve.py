"""Bloom-style join prefilter that drops non-matching rows before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from hoopcast.limits import TASK_ROWS

BITS_PER_KEY = 8
BITS_PER_BITMAP = 32_768
# Caps the total bitmap size at 64 MB.
MAX_BITMAPS = 16_384


def prefilter_by_key_bitmap(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Keep all rows whose keys are in `filter_keys`, with a false positive rate of about 1/8.

    Each key in `filter_keys` sets one bit in a broadcast bitmap table. The table size is capped, so
    the false positive rate rises for very large key sets. There are no false negatives.
    """
    bitmap_count = min(key_count * BITS_PER_KEY // BITS_PER_BITMAP + 1, MAX_BITMAPS)
    bit_position = (
        pmod(xxhash64(*keys), bitmap_count * BITS_PER_BITMAP)
        .cast("int")
        .alias("_place")
    )
    bitmap_index = floor(col("_place") / BITS_PER_BITMAP)
    bit_offset = col("_place") % BITS_PER_BITMAP

    # Cast to the key types of `rows`, since equal numbers of different types hash differently.
    cast_keys = filter_keys.select(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    num_partitions = max(math.ceil(key_count / TASK_ROWS.of(rows.sparkSession)), 1)
    bitmaps = (
        cast_keys.select(bit_position)
        .repartition(num_partitions, bitmap_index)
        .withColumn("_number", bitmap_index)
        .groupBy("_number")
        .agg(bitmap_construct_agg(bit_offset).alias("_bitmap"))
    )
    byte = substring("_bitmap", shiftright(bit_offset, 3) + 1, lit(1))
    is_set = bit_get(conv(F.hex(byte), 16, 10).cast("int"), bit_offset % 8) == 1
    join_condition = (bitmap_index == col("_number")) & is_set
    return (
        rows.select("*", bit_position)
        .join(broadcast(bitmaps), join_condition, "left_semi")
        .drop("_place")
    )
