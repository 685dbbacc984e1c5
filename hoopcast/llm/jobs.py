"""Jobs that apply each text operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from hoopcast.llm import html_text, packing, threads, token_counts, warc
from hoopcast.llm.blocks import configure_arrow_batch_size
from hoopcast.llm.class_model import fit_class_model
from hoopcast.llm.decontamination import Decontaminator
from hoopcast.llm.jaccard import JaccardJoin
from hoopcast.llm.language import fit_language_model
from hoopcast.llm.quality import QualityFilter
from hoopcast.llm.tokenizer import TokenizerFile
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables

HELD_OUT_REMAINDER = 2
END_OF_DOCUMENT_ID = 1


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all of them.

    The rest are flagged `held_out`, so their `lang_pred` can be used to evaluate accuracy.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=4)
    prediction = fit_language_model(docs.filter(~held_out)).prediction()
    predictions_df = docs.select("doc_id", held_out, prediction.alias("found"))
    return predictions_df.select("doc_id", "held_out", "found.*")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    benchmark_df = Tables(spark, data_dir).as_stored("benchmark")
    return Decontaminator(benchmark_df).judge(_read_documents(spark, data_dir))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    return QualityFilter().judge(_read_documents(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard WARC files and verify them by reading every record back.

    The files are written to `archives/`, which must not already exist. Returns one row per page.
    """
    archives_path = (Folder.output(spark, out_dir) / "archives").path
    warc.write_archives(Tables(spark, data_dir).as_stored("pages"), archives_path)
    return warc.summarize_archived_pages(warc.read_archives(spark, archives_path))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each chunk.

    `ids_crc32` is the checksum of a chunk's token ids.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    chunks_df = packing.pack(
        _read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def thread_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link quotes to their source messages, strip them, and arrange messages into reply threads."""
    return threads.thread_conversations(
        Tables(spark, data_dir).as_stored("conversations")
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than 512 tokens."""
    tokenizer = TokenizerFile.read(tokenizer_path)
    return token_counts.count_tokens(_read_documents(spark, data_dir), tokenizer)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-based bigram model on 6/7 of the documents and score all of them.

    The rest are flagged `held_out`. A higher `perplexity` indicates less typical text.
    """
    configure_arrow_batch_size(spark)
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=7)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return JaccardJoin(_read_documents(spark, data_dir), width=3, percent=90).classes()


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads, comments and markup."""
    return html_text.extract_main_text(Tables(spark, data_dir).as_stored("pages"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).as_stored("documents")


def _is_held_out(one_in: int) -> Column:
    """Flag a deterministic holdout split by the CRC32 of `doc_id`. Null ids are never held out."""
    remainder = crc32(col("doc_id").cast("string")) % one_in
    return remainder.eqNullSafe(HELD_OUT_REMAINDER).alias("held_out")
