"""Skew-aware joins for tables dominated by a hot key, such as the catch-all team."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hoopcast.functions.common import all_not_null
from hoopcast.functions.draws import DEFAULT_SEED
from hoopcast.limits import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS
from hoopcast.sources.storage import materialize

MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000

# Expected sample size for a key at the hot-key threshold; gives row estimates within about 5%.
SAMPLES_PER_HOT_KEY = 500


@dataclass(frozen=True)
class JoinKeySource:
    """A DataFrame that is cheap to scan, and the row-wise transform that adds its join keys."""

    rows: DataFrame
    with_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the number of tasks needed to avoid spilling, or `None` if one per core is enough.

    Adaptive query execution (AQE) sizes tasks by compressed bytes. Narrow rows take ten times that
    in a sort or a hash table, and would spill.
    """
    num_tasks = math.ceil(row_count / TASK_ROWS.of(spark))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_hot_keys(
    rows: DataFrame | JoinKeySource, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys too large for one task with their estimated `key_rows`, or `None` if none.

    The result only affects partitioning: keys that are not listed are still processed in full.
    It is capped at the largest `MAX_HOT_KEYS` keys, so it is safe to broadcast.
    """
    source = (
        rows if isinstance(rows, JoinKeySource) else JoinKeySource(rows.select(*keys))
    )
    spark = source.rows.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    sample_fraction = min(SAMPLES_PER_HOT_KEY / threshold, 1.0)
    hot_keys = (
        source.with_keys(source.rows.sample(sample_fraction, DEFAULT_SEED))
        .groupBy(*keys)
        .agg((count("*") / sample_fraction).alias("key_rows"))
        .filter(col("key_rows") > threshold)
    )
    top_keys = hot_keys.orderBy(desc("key_rows")).limit(MAX_HOT_KEYS).toArrow()
    return (
        broadcast(spark.createDataFrame(top_keys, hot_keys.schema))
        if top_keys.num_rows
        else None
    )


class Lookup:
    """A lookup table with a few rows per key, for joining to fact tables that may be skewed.

    The table is materialized and counted once. If small, it is broadcast. Otherwise it uses a
    shuffle join that salts each hot key's fact rows and replicates its lookup rows for every salt.

    In the join methods, `spread_by` names columns of `facts` that vary within a key, and `how` is
    `inner`, `left`, `left_semi` or `left_anti`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = materialize(rows)
        self.keys = list(keys)
        self.row_count = self.rows.count()
        self.small = self.row_count <= BROADCAST_ROWS.of(rows.sparkSession)

    def keyed_by(self, keys: Sequence[str]) -> Lookup:
        """Return a lookup over the same materialized rows with different join keys."""
        lookup = copy.copy(self)
        lookup.keys = list(keys)
        return lookup

    def reshaped(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a lookup over the same materialized rows with transformed non-key columns."""
        lookup = copy.copy(self)
        lookup.rows = transform(self.rows)
        return lookup

    def join(
        self, facts: DataFrame, *, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the lookup's non-key columns to the matching rows of `facts`."""
        if self.small:
            return facts.join(broadcast(self.rows), self.keys, how)
        return skew_aware_join(facts, self.rows, self.keys, spread_by, how)

    def join_teams(
        self,
        facts: DataFrame,
        *team_columns: str,
        spread_by: Sequence[str],
        how: str = "inner",
        origin: JoinKeySource | None = None,
    ) -> DataFrame:
        """Join on each team column as `team_id`, adding columns named by `team_column_name`.

        If given, `origin` is used to find hot keys and size partitions without computing `facts`.
        """
        hot_keys = num_partitions = None
        if not self.small:
            hot_keys = self._hot_teams(origin or facts, team_columns)
            if origin:
                num_partitions = estimate_task_count(
                    facts.sparkSession, max(origin.rows.count(), self.row_count)
                )
        for team_column in team_columns:
            facts = self._join_team(
                facts, team_column, hot_keys, spread_by, how, num_partitions
            )
        return facts

    def join_pairs(
        self,
        facts: DataFrame,
        team1_column: str,
        team2_column: str,
        *aggregates: Column,
    ) -> DataFrame:
        """Aggregate the facts by team pair, and look up both teams as `join_teams` does.

        Pairs seldom repeat, so map-side aggregation would hold an entire input split in memory.
        They are aggregated after the shuffle, in the partition with the first team's lookup row.
        """
        hot_keys = self._hot_teams(facts, [team1_column, team2_column])
        lookup, salt = self._for_team(team1_column, hot_keys)
        join_keys = salt.keys + salt.columns
        pairs = (
            repartition_without_coalescing(salt.deal(facts, [team2_column]), join_keys)
            .groupBy(*join_keys, team2_column)
            .agg(*aggregates)
        )
        if self.small:
            pairs = pairs.join(broadcast(lookup), salt.keys)
        else:
            pairs = pairs.join(salt.copy(lookup), join_keys)
        return self._join_team(
            pairs.drop(salt.name), team2_column, hot_keys, [team1_column], "inner"
        )

    def _hot_teams(
        self, facts: DataFrame | JoinKeySource, team_columns: Sequence[str]
    ) -> DataFrame | None:
        def explode_teams(rows: DataFrame) -> DataFrame:
            return rows.withColumn("team_id", explode(array(*team_columns)))

        if isinstance(facts, JoinKeySource):
            exploded_source = JoinKeySource(
                facts.rows, lambda rows: explode_teams(facts.with_keys(rows))
            )
            return find_hot_keys(exploded_source, self.keys)
        return find_hot_keys(explode_teams(facts), self.keys)

    def _for_team(
        self, team_column: str, hot_keys: DataFrame | None
    ) -> tuple[DataFrame, _Salt]:
        keys = [team_column if key == "team_id" else key for key in self.keys]
        prefixed_names = {
            name: team_column_name(team_column, name) for name in self.rows.columns
        }
        lookup = self.rows.toDF(*(prefixed_names | dict(zip(self.keys, keys))).values())
        team_hot_keys = (
            None
            if hot_keys is None
            else hot_keys.withColumnRenamed("team_id", team_column)
        )
        return lookup, _Salt("salt", keys, team_hot_keys)

    def _join_team(
        self,
        facts: DataFrame,
        team_column: str,
        hot_keys: DataFrame | None,
        spread_by: Sequence[str],
        how: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        lookup, salt = self._for_team(team_column, hot_keys)
        if self.small:
            return facts.join(broadcast(lookup), salt.keys, how)
        return salted_join(
            facts, lookup, salt.keys, salt.hot, spread_by, how, num_partitions
        )


def team_column_name(team_column: str, name: str) -> str:
    """Prefix a column name by team: `w_rating` for `w_team_id`, `team1_rating` for `team1_id`."""
    return f"{team_column.partition('_')[0]}_{name}"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    spread_by: Sequence[str],
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Equi-join `facts` to `lookup`, salting `hot_keys` to spread each across several tasks."""
    salt = _Salt("salt", keys, hot_keys)
    facts = salt.deal(facts, spread_by)
    lookup = salt.copy(lookup)
    join_keys = keys + salt.columns
    if num_partitions:
        facts = facts.repartition(num_partitions, *join_keys)
        lookup = lookup.repartition(num_partitions, *join_keys)
    return facts.join(lookup, join_keys, how).drop(salt.name)


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Scan `facts` for hot keys, then run a `salted_join`."""
    return salted_join(facts, lookup, keys, find_hot_keys(facts, keys), spread_by, how)


def many_to_many_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run an inner equi-join in which either or both sides may have hot keys.

    Rows that share a key must differ in at least one other column.
    """
    left_salt = _Salt("left_salt", keys, find_hot_keys(left, keys))
    right_salt = _Salt("right_salt", keys, find_hot_keys(right, keys))
    left = right_salt.copy(left_salt.deal(left, left.columns))
    right = left_salt.copy(right_salt.deal(right, right.columns))
    joined = left.join(right, keys + left_salt.columns + right_salt.columns)
    return joined.drop(left_salt.name, right_salt.name)


def tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the per-key Cartesian product of both sides, for when every pair is needed.

    Both sides need a `blocks` column with the number of blocks to hash each key's rows into. The
    join key includes the block pair, so join groups stay small even for a very large key.
    """
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))

    def assign_tiles(
        rows: DataFrame, hashed_column: str, replicated_column: str
    ) -> DataFrame:
        bucketed = rows.withColumn(
            hashed_column, pmod(xxhash64(*rows.columns), "blocks")
        )
        return bucketed.withColumn(replicated_column, all_block_ids).drop("blocks")

    tile_keys = ["left_block", "right_block"]
    # Force a sort-merge join: a broadcast would build all pairs in the few tasks that scan the other side.
    left = assign_tiles(left, *tile_keys)
    right = assign_tiles(right, *reversed(tile_keys)).hint("merge")
    return left.join(right, keys + tile_keys).drop(*tile_keys)


@contextmanager
def repeated_join(
    facts: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Shuffle and cache `facts` once, and yield a function for salted joins to successive lookups."""
    salt = _Salt("salt", keys, find_hot_keys(facts, keys))
    join_keys = keys + salt.columns
    cached_facts = (
        repartition_without_coalescing(salt.deal(facts, spread_by), join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )
    try:
        yield lambda lookup: cached_facts.join(salt.copy(lookup), join_keys).drop(
            salt.name
        )
    finally:
        cached_facts.unpersist()


def repartition_without_coalescing(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, so that AQE does not coalesce."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@dataclass(frozen=True)
class _Salt:
    """A salt column that splits each `hot` key into several join keys; omitted if no key is hot."""

    name: str
    keys: list[str]
    hot: DataFrame | None

    @property
    def columns(self) -> list[str]:
        return [] if self.hot is None else [self.name]

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts. Null keys never match, so they can take any salt."""
        row_hash = xxhash64(*spread_by)
        keys_not_null = all_not_null(*self.keys)
        return self._add(
            rows, lambda n: when(keys_not_null, pmod(row_hash, n)).otherwise(row_hash)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._add(rows, lambda n: explode(sequence(lit(0), n - 1)))

    def _add(
        self, rows: DataFrame, salt_from_count: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return rows
        num_salts = ceil(
            coalesce("key_rows", lit(1)) / HOT_KEY_ROWS.of(rows.sparkSession)
        )
        salt = salt_from_count(least(num_salts, lit(MAX_SALTS)))
        return (
            rows.join(self.hot, self.keys, "left")
            .withColumn(self.name, salt)
            .drop("key_rows")
        )
