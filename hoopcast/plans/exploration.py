"""Jobs that show what the data looks like."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopcast.concurrency import run_concurrently
from hoopcast.operators import profiling, quantiles
from hoopcast.operators.rows import union_all
from hoopcast.plans import inputs
from hoopcast.schemas import FEATURES
from hoopcast.sources.reports import write_report
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables

RESULT_TABLES = ["regular_results", "tourney_results"]
CORE_TABLES = ["teams", *RESULT_TABLES, "tourney_seeds"]
RESULT_NUMERIC_COLUMNS = [
    "season",
    "day_num",
    "w_team_id",
    "w_score",
    "l_team_id",
    "l_score",
    "num_ot",
]
PERCENTILES = [1, 25, 50, 75, 99]


def explore_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the numbers in both result tables, and store the whole exploration report.

    Beside the `summary/` lie the data for charts of winning scores, win margins and win locations.
    Each core table's first rows and null counts are logged, and kept in `reports/`.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    results = union_all(_add_table_name(name, tables[name]) for name in RESULT_TABLES)

    def summarise() -> DataFrame:
        summary = profiling.describe(
            results, ["table_name", "league"], RESULT_NUMERIC_COLUMNS
        )
        return (out / "summary").write_table(summary)

    def store_chart(job: Callable[[SparkSession, str], DataFrame]) -> None:
        (out / job.__name__).write_table(job(spark, data_dir))

    def show_first_rows(name: str) -> None:
        write_report(out, f"first_rows_{name}", profiling.preview(tables[name]))

    charts = score_histograms, score_densities, location_counts
    stored_summary, *_ = run_concurrently(
        spark,
        summarise,
        lambda: write_report(out, "null_counts", null_counts(spark, data_dir)),
        *(partial(store_chart, job) for job in charts),
        *(partial(show_first_rows, name) for name in CORE_TABLES),
    )
    return stored_summary


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the four core tables, per league.

    Only true nulls count; empty text and words such as `NA` are values.
    """
    tables = Tables(spark, data_dir)
    return union_all(
        _add_table_name(name, profiling.null_counts(tables[name]))
        for name in CORE_TABLES
    )


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season wins by where they happened, exactly as the source spells it.

    One row per league and spelling, with its `share` and `place`, so odd spellings show up.
    """
    return profiling.compute_frequencies(
        Tables(spark, data_dir)["regular_results"], "w_loc"
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of tournament winning scores and win margins.

    Bins have equal width and cover each league's range. Empty ones are included, for charting.
    """
    return profiling.compute_histograms(
        profiling.compute_score_counts(Tables(spark, data_dir)["tourney_results"])
    )


def score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smooth density curves that go over the tournament score histograms.

    Each league and metric with at least two different values gets a Gaussian kernel estimate at 200
    points across its range.
    """
    return profiling.estimate_densities(
        profiling.compute_score_counts(Tables(spark, data_dir)["tourney_results"])
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasons on record with their games, distinct teams and distinct pairings.

    One row per league and season, over the rows that name both teams. The counts are exact.
    """
    return profiling.season_coverage(Tables(spark, data_dir)["regular_results"])


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct teams and pairings per season and to date, to size tables in advance.

    Only sketches are shuffled, so this is far cheaper than `season_coverage`; the standard error is
    0.8%. A pair that met in several seasons counts once in the figure to date.
    """
    return profiling.estimate_season_coverage(
        Tables(spark, data_dir)["regular_results"]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outer percentiles of the matchup features in a single pass.

    One row per league, feature and percentile, skipping nulls. Estimates are within 0.1% in rank.
    """
    features = inputs.features(Tables(spark, data_dir))
    return quantiles.approximate_quantiles(features, FEATURES, PERCENTILES)


def _add_table_name(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(lit(name).alias("table_name"), "*")
