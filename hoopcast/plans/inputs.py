"""Derived input tables shared by several jobs."""

from pyspark.sql import DataFrame

from hoopcast.operators import forecasts, games, labels, matchups, team_stats
from hoopcast.operators.skew import Lookup, estimate_task_count
from hoopcast.sources.storage import materialize
from hoopcast.sources.tables import Tables, repartition_small_input


def load_all_results(tables: Tables) -> DataFrame:
    return games.union_phases(tables["regular_results"], tables["tourney_results"])


def load_team_seasons(tables: Tables) -> DataFrame:
    return team_stats.compute_team_season_stats(
        tables["regular_results"], tables["teams"], tables["tourney_seeds"]
    )


def load_season_stats(tables: Tables) -> Lookup:
    return matchups.build_season_stats_lookup(load_team_seasons(tables))


def load_template(tables: Tables) -> DataFrame:
    return repartition_small_input(tables["submission_template"], "id")


def features(tables: Tables) -> DataFrame:
    return matchups.build_matchup_features(
        load_template(tables), load_season_stats(tables)
    )


def load_outcomes(tables: Tables) -> DataFrame:
    results = load_all_results(tables)
    return labels.build_pair_outcomes(
        results, estimate_task_count(tables.spark, results.count())
    )


def load_labelled_features(tables: Tables) -> DataFrame:
    """Return each matchup's features and `result`, which is null if the teams never played."""
    labelled = matchups.build_labelled_features(
        load_template(tables), load_season_stats(tables), load_outcomes(tables)
    )
    return labelled.drop("stage")


def materialize_labelled_features(tables: Tables) -> DataFrame:
    """Materialize the labelled features, partitioned by league, for reuse across training passes."""
    return materialize(load_labelled_features(tables), "league")


def load_graded_forecasts(tables: Tables) -> DataFrame:
    return forecasts.grade_forecasts(
        repartition_small_input(tables["forecasts"], "row_no"), load_outcomes(tables)
    )
