"""Per-league models: training eligibility, scoring, saving and loading."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hoopcast.concurrency import map_concurrently
from hoopcast.models.win_model import WinModel
from hoopcast.operators.labels import class_count_aggregates
from hoopcast.operators.rows import union_all
from hoopcast.schemas import LEAGUES
from hoopcast.sources.feature_files import warn_if_few_rows
from hoopcast.sources.storage import Folder

log = logging.getLogger(__name__)

MIN_EXAMPLES_PER_CLASS = 10

# Exceptions raised by corrupt files or failed Spark jobs.
MODEL_ERRORS = (
    Py4JJavaError,
    PySparkException,
    OSError,
    ValueError,
    KeyError,
    TypeError,
)


def filter_league(df: DataFrame, league: str) -> DataFrame:
    return df.filter(col("league") == league)


def find_trainable_leagues(labelled_df: DataFrame) -> dict[str, int]:
    """Return the total example count for each league with enough examples of both classes.

    Other leagues are skipped with a warning.
    """
    example_counts = {}
    for league, wins, losses in sorted(
        labelled_df.groupBy("league").agg(*class_count_aggregates()).collect()
    ):
        if min(wins, losses) < MIN_EXAMPLES_PER_CLASS:
            log.warning(
                "skipping league %s: only %d wins and %d losses", league, wins, losses
            )
        else:
            warn_if_few_rows(league, wins + losses)
            example_counts[league] = wins + losses
    return example_counts


def score_leagues(df: DataFrame, models: Mapping[str, WinModel]) -> DataFrame:
    """Add `pred` using each league's model, dropping rows from leagues without one."""
    scored_dfs = [
        model.score(filter_league(df, league)) for league, model in models.items()
    ]
    return union_all([empty_scores(df, "pred"), *scored_dfs])


def empty_scores(df: DataFrame, *columns: str) -> DataFrame:
    """Return an empty DataFrame with the schema of `df` plus the given score columns."""
    return df.limit(0).withColumns({name: lit(None).cast("double") for name in columns})


def save_models(
    models: Mapping[str, WinModel],
    output_dir: Folder,
    metrics: Mapping[str, dict] | None = None,
) -> None:
    """Save each league's model and its `metrics` under `models/<league>/<model type>`."""

    def save(league: str) -> None:
        model = replace(models[league], metrics=(metrics or {}).get(league, {}))
        model.save(output_dir / "models" / league / model.spec.model_type)

    map_concurrently(output_dir.spark, save, models)


def load_model(output_dir: Folder, league: str, model_type: str) -> WinModel | None:
    """Load a league's saved model, or warn and return `None` if it is missing or unreadable."""
    try:
        return WinModel.load(output_dir / "models" / league / model_type)
    except MODEL_ERRORS as error:
        log.warning(
            "no usable saved %s model for league %s: %s", model_type, league, error
        )
        return None


def load_models(
    output_dir: Folder, model_type: str, leagues: Iterable[str] = LEAGUES
) -> dict[str, WinModel]:
    """Load the saved models for `leagues`, skipping any that are missing or unreadable."""
    models = map_concurrently(
        output_dir.spark,
        lambda league: load_model(output_dir, league, model_type),
        leagues,
    )
    return {league: model for league, model in models.items() if model}


def rank_feature_importances(
    models: Mapping[str, WinModel], top_n: int | None = None
) -> list[dict]:
    """Return one record per league and feature, with its rank in `place`.

    If `top_n` is set, keep only that many features per league.
    """
    return [
        {
            "league": league,
            "model_type": model.spec.model_type,
            "feature_name": feature,
            "importance": importance,
            "place": rank,
        }
        for league, model in models.items()
        for rank, (feature, importance) in enumerate(
            model.importances()[:top_n], start=1
        )
    ]
