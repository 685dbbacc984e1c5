"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering buckets sets by their rarest shingles, so any two similar sets share a bucket.
   Large buckets are split into blocks, and each unit of work (a cell) holds at most two blocks.
3. Each task indexes its cells' count vectors in an R-tree and self-joins it (`count_tree`).
4. The candidate pairs are verified against the full texts.

Clustering only needs enough edges to connect each component. A probe phase therefore checks only
each set's best candidate, followed by its best candidate outside the resulting component. The full
search then covers every cell but skips pairs that are already connected. As a result, the number of
comparisons for a large group of near-duplicates is roughly linear in its size.

Null texts and texts without words have empty sets and never match, nor do rows with a null `doc_id`.
Rows that share a `doc_id` are treated as versions of one document, which gets all of their edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hoopcast.functions.common import coalesce_zero
from hoopcast.llm.blocks import run_start_mask, map_text_blocks
from hoopcast.llm.count_tree import SetPoints, candidate_pairs
from hoopcast.llm.shingles import PROFILE_SCHEMA, Shingler, decode_count_vectors
from hoopcast.operators.graph import connected_components
from hoopcast.operators.skew import Lookup, find_hot_keys, salted_join
from hoopcast.sources.storage import materialize

SET_KEY = ["size", "sum", "mixed_sum"]
CELL_KEY = ["bucket", "low_block", "high_block"]
PAIR_KEY = ["left_id", "right_id"]

# The probe phase searches a few buckets per set, in small blocks. It only affects performance.
PROBE_BUCKETS = 3
PROBE_BLOCK_SIZE = 128


class JaccardJoin:
    """Match documents whose `width`-word shingle sets have Jaccard similarity of at least `percent`.

    `docs` must have an integer `doc_id` and a `text` column. `block_size` and `frequency_cells` (the
    size of the shingle frequency table) affect how work is partitioned, but never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        block_size: int = 1024,
        frequency_cells: int = 1 << 21,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )
        self._shingler = Shingler(width)
        self._percent = percent
        self._block_size = block_size
        self._docs = docs
        self._texts = docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        )

        frequencies = self._shingler.commonness(docs, frequency_cells)
        profile = map_text_blocks(
            partial(self._shingler.profiles, frequencies, percent), PROFILE_SCHEMA
        )
        rows = self._texts.select("doc_id", profile.alias("set")).select(
            "doc_id", "set.*"
        )
        self._rows = materialize(rows.withColumn("row", monotonically_increasing_id()))

        valid_rows = self._rows.filter(col("doc_id").isNotNull() & (col("size") > 0))
        row_key = struct("doc_id", "row")
        groups = valid_rows.groupBy(SET_KEY).agg(
            F.min(row_key).alias("first"), F.count("*").alias("rows")
        )
        duplicate_groups = Lookup(groups.filter(col("rows") > 1), SET_KEY)
        members = duplicate_groups.join(valid_rows, spread_by=["row"], how="left")
        self._members = members.withColumn("first", coalesce("first", row_key))
        self._sets = self._members.filter(col("first.row") == col("row"))
        self._entries = materialize(self._route())

    def membership(self) -> DataFrame:
        """Map each matchable `doc_id` to `representative_id`, the smallest id with the same set."""
        return self._members.select(
            "doc_id", col("first.doc_id").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return all similar representative pairs: `left_id`, `right_id`, `shared`, `union` sizes."""
        return self._sweep(self._entries.withColumn("component", col("doc_id")))

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id)."""
        probe_components = self._scouted_components()
        remaining_edges = self._sweep(_with_component(self._entries, probe_components))
        duplicate_edges = self.membership().filter(
            col("doc_id") != col("representative_id")
        )
        components = connected_components(
            probe_components.union(remaining_edges.select(PAIR_KEY)).union(
                duplicate_edges
            )
        )
        labelled = _with_component(self._rows, components).select(
            "doc_id", "size", "component"
        )
        return labelled.toDF("doc_id", "n_shingles", "component_id")

    def keep_one_per_class(self) -> DataFrame:
        """Deduplicate to the row with the smallest id per component, keeping all null-id rows.

        If several rows share that id, keep one with the longest text. Rows are returned unchanged.
        """
        id_counts = (
            self.classes()
            .dropna(subset="doc_id")
            .groupBy("doc_id", "component_id")
            .count()
        )
        is_canonical = col("doc_id") == col("component_id")
        duplicate_ids = id_counts.filter(~is_canonical | (col("count") > 1)).select(
            "doc_id", is_canonical.alias("first")
        )
        duplicate_ids = Lookup(duplicate_ids, ["doc_id"])

        rows = self._docs.select("doc_id", "text", struct("*").alias("whole"))
        rows = duplicate_ids.join(rows, spread_by=["text"], how="left")
        deduplicated = rows.filter(col("first").isNull()).select("whole")
        if not duplicate_ids.rows.filter("first").isEmpty():
            longest = max_by("whole", struct(length("text"), "text")).alias("whole")
            deduplicated = deduplicated.union(
                rows.filter("first").groupBy("doc_id").agg(longest).select("whole")
            )
        return deduplicated.select("whole.*")

    def _route(self) -> DataFrame:
        """Return an entry per set and `bucket` that could be its first overlap with a similar set.

        Sets that first overlap at a shingle share no rarer ones, which bounds the size of a possible
        match (`reach`). Among buckets with identical members, only the earliest can be a first overlap.
        """
        percent = self._percent
        entries = self._sets.select(
            "doc_id", "row", "size", posexplode("prefix").alias("place", "bucket")
        ).withColumn(
            "reach", expr(f"(size - place) * {100 + percent} div {percent} - size")
        )
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("members"),
            bit_xor(xxhash64("row")).alias("roster"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        earliest_buckets = (
            buckets.filter("members > 1 AND most_reach >= least_size")
            .groupBy("members", "roster", "least_size")
            .agg(
                max_by("bucket", "most_reach").alias("bucket"),
                F.max("most_reach").alias("most_reach"),
            )
        )
        bucketed = Lookup(earliest_buckets.drop("roster"), ["bucket"]).join(
            entries, spread_by=["row"]
        )
        size_filtered = bucketed.filter("reach >= least_size AND size <= most_reach")
        return size_filtered.select(
            "bucket", "members", "doc_id", "row", "size", "reach"
        )

    def _scouted_components(self) -> DataFrame:
        """Compute partial connected components by probing, without a full search.

        Best-candidate edges leave a large group fragmented, and a full search would compare all pairs
        across fragments. Re-probe the largest such buckets as long as each round halves those pairs.
        """
        singletons = self._entries.withColumn("component", col("doc_id"))
        components = connected_components(self._scout(singletons, "reach"))
        previous_pair_count = math.inf
        while True:
            entries = _with_component(self._entries, components)
            count = col("count")
            cross_component_pairs = (
                F.pow(F.sum(count), 2) - F.sum(F.pow(count, 2))
            ) / 2
            buckets = entries.groupBy("bucket", "component").count().groupBy("bucket")
            buckets = buckets.agg(
                cross_component_pairs.alias("pairs"), F.sum(count).alias("sets")
            )
            hot_buckets = Lookup(buckets.filter("pairs > sets"), ["bucket"])
            pair_count = hot_buckets.rows.agg(coalesce_zero(F.sum("pairs"))).first()[0]
            if not 0 < pair_count <= previous_pair_count / 2:
                return components
            edges = self._scout(hot_buckets.join(entries, spread_by=["row"]), "members")
            components = connected_components(components.union(edges))
            previous_pair_count = pair_count

    def _scout(self, entries: DataFrame, order_col: str) -> DataFrame:
        """Probe for a subset of the edges between components, at a cost linear in the set count.

        Each set is searched only in its top buckets, ranked by `order_col` in descending order.
        """
        bucket_rank = row_number().over(
            Window.partitionBy("row").orderBy(desc(order_col), "bucket")
        )
        entries = entries.withColumn("turn", bucket_rank).filter(
            col("turn") <= PROBE_BUCKETS
        )
        # Hash-partition large buckets twice with different salts to connect their blocks.
        n_blocks = ceil(col("members") / PROBE_BLOCK_SIZE)
        entries = entries.withColumn(
            "deal", explode(_index_range(least(n_blocks, lit(2))))
        )
        block = col("deal") * n_blocks + pmod(
            xxhash64("bucket", "doc_id", "deal"), n_blocks
        )
        cells = entries.withColumns(
            dict.fromkeys(["block", "low_block", "high_block"], block)
        )
        return self._verify(self._search(cells, best_only=True)).select(PAIR_KEY)

    def _sweep(self, entries: DataFrame) -> DataFrame:
        """Run a full search for all edges between entries in different components.

        Each bucket's largest component gets dedicated blocks, which needn't be compared to each other.
        """
        component_sizes = entries.groupBy("bucket", "component").count()
        buckets = component_sizes.groupBy("bucket").agg(
            max_by("component", "count").alias("largest"),
            ceil(F.max("count") / self._block_size).alias("settled"),
            ceil((F.sum("count") - F.max("count")) / self._block_size).alias("loose"),
        )
        entries = Lookup(buckets.filter("loose > 0"), ["bucket"]).join(
            entries, spread_by=["row"]
        )

        n_largest_blocks = col("settled")
        n_other_blocks = col("loose")
        row_hash = xxhash64("row")
        in_largest = col("component") == col("largest")
        block = when(
            in_largest, n_other_blocks + pmod(row_hash, n_largest_blocks)
        ).otherwise(pmod(row_hash, n_other_blocks))
        paired_block = explode(
            _index_range(
                when(in_largest, n_other_blocks).otherwise(
                    n_other_blocks + n_largest_blocks
                )
            )
        )
        cells = entries.select(
            "*", block.alias("block"), paired_block.alias("met")
        ).withColumns(
            {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
        )
        return self._verify(self._search(cells, best_only=False))

    def _search(self, cells: DataFrame, best_only: bool) -> DataFrame:
        points = cells.join(self._rows.select("row", "counts"), "row")
        points = points.select(
            *CELL_KEY, "block", "doc_id", "component", "size", "reach", "counts"
        )
        sorted_points = points.repartition(*CELL_KEY).sortWithinPartitions(CELL_KEY)
        search_partition = partial(_search_cells, self._percent, best_only)
        return materialize(
            sorted_points.mapInArrow(
                search_partition, "left_id long, right_id long"
            ).distinct()
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        doc_ids = pairs.select(explode(array(*PAIR_KEY)).alias("doc_id"))
        candidate_ids = Lookup(doc_ids.distinct(), ["doc_id"])
        texts = candidate_ids.join(self._texts, spread_by=["text"], how="left_semi")
        texts = materialize(texts.distinct())
        hot_keys = find_hot_keys(doc_ids, ["doc_id"])
        for id_col in PAIR_KEY:
            renamed_hot_keys = (
                None
                if hot_keys is None
                else hot_keys.withColumnRenamed("doc_id", id_col)
            )
            pairs = salted_join(
                pairs,
                texts.toDF(id_col, f"{id_col}_text"),
                [id_col],
                renamed_hot_keys,
                PAIR_KEY,
            )

        shingler = self._shingler

        def compute_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
            return shingler.overlaps(left, right)

        overlap_udf = arrow_udf(
            compute_overlaps, "shared long, union long"
        ).asNondeterministic()
        scored_pairs = pairs.select(
            *PAIR_KEY, overlap_udf("left_id_text", "right_id_text").alias("overlap")
        )
        is_similar = 100 * col("shared") >= self._percent * col("union")
        return materialize(
            scored_pairs.select(*PAIR_KEY, "overlap.*").filter(is_similar)
        )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = Lookup(components.toDF("doc_id", "component"), ["doc_id"])
    labelled = labels.join(rows, spread_by=["row"], how="left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _search_cells(
    percent: int, best_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, cell_ids in _batch_by_cell(batches):
        columns = {
            name: rows[name].to_numpy()
            for name in rows.schema.names
            if name != "counts"
        }
        within_block = columns["low_block"] == columns["high_block"]
        side = np.where(within_block, -1 - np.arange(len(rows)), columns["block"])
        counts = decode_count_vectors(rows["counts"])
        points = SetPoints(
            counts,
            columns["size"],
            columns["reach"],
            cell_ids,
            columns["component"],
            side,
        )

        candidates = candidate_pairs(points, percent)
        for left, right, *_ in (
            [_select_best_candidates(candidates, points.size)]
            if best_only
            else candidates
        ):
            ids = columns["doc_id"][left], columns["doc_id"][right]
            yield pa.record_batch([np.minimum(*ids), np.maximum(*ids)], PAIR_KEY)


def _batch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on cell boundaries, yielding each batch with its per-row cell ids."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_cell_start = np.any(
            [run_start_mask(rows[name].to_numpy()) for name in CELL_KEY], axis=0
        )
        last_start = np.flatnonzero(is_cell_start)[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield rows[:last_start], np.cumsum(is_cell_start[:last_start])
    for rows in pending:
        yield rows, np.zeros(len(rows), np.int64)


def _select_best_candidates(
    candidates: Iterator[tuple], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with the earlier one with the highest bound, so near-duplicates form a tree."""
    best_bound = np.zeros(len(sizes))
    best_match = np.full(len(sizes), -1)
    for earlier, later, overlap in candidates:
        bound = overlap / (sizes[earlier] + sizes[later])
        np.maximum.at(best_bound, later, bound)
        is_best = bound == best_bound[later]
        best_match[later[is_best]] = earlier[is_best]
    return best_match[best_match >= 0], np.flatnonzero(best_match >= 0)
