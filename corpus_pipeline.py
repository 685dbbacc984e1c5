"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four stages filter documents and preserve the input columns, including any extra ones. Empty input
produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hoopcast.llm import packing
from hoopcast.llm.blocks import configure_arrow_batch_size
from hoopcast.llm.decontamination import Decontaminator
from hoopcast.llm.jaccard import JaccardJoin
from hoopcast.llm.jobs import END_OF_DOCUMENT_ID
from hoopcast.llm.language import fit_language_model
from hoopcast.llm.quality import QualityFilter
from hoopcast.llm.tokenizer import TokenizerFile
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        configure_arrow_batch_size(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the existing labels and set `lang` to its prediction.

    Drops documents that are null, contain no letters or have no confident prediction. If no
    document is labeled, all are kept. Duplicate rows are treated identically.
    """
    return fit_language_model(docs).keep_identified(docs)


@_with_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short or repetitive documents, and outliers for their language and source.

    A null language or source forms its own group. Duplicate rows are treated identically.
    """
    return QualityFilter().keep(docs)


@_with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of their five-word shingles. Rows with the same id
    are deduplicated to one. Rows with no id or no words never match.
    """
    return JaccardJoin(docs, width=5, percent=80).keep_one_per_class()


@_with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return Decontaminator(Tables(spark, sf_dir).as_stored("benchmark")).keep_clean(docs)


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row of token ids per segment.

    A null or empty text produces only the end-of-document token.
    """
    segments = packing.pack(docs, TokenizerFile.read(), END_OF_DOCUMENT_ID)
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate and pack the `documents` table, writing each stage to Parquet."""
    output = Folder.output(spark, out_dir)
    docs = Tables(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        docs = (output / name).write_table(stage(spark, docs, sf_dir))
    return docs
