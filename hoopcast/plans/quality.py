"""Data quality jobs that validate data before downstream use."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.concurrency import map_concurrently
from hoopcast.operators import matchups, validation
from hoopcast.operators.scaling import profile_features
from hoopcast.plans import inputs
from hoopcast.schemas import feature_columns, require_columns
from hoopcast.sources import feature_files
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables, create_local_dataframe

log = logging.getLogger(__name__)

TABLE_RULES = {
    "regular_results": validation.RESULT_RULES,
    "tourney_results": validation.RESULT_RULES,
    "tourney_seeds": validation.SEED_RULES,
}


def validate_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values, invalid games, unknown teams and duplicate keys in results and seeds.

    Failing rows go to `quarantine/<table>/`, once per failed check. A missing column raises an
    error, and an empty table logs a warning.
    """
    tables = Tables(spark, data_dir)
    quarantine = Folder.output(spark, out_dir) / "quarantine"

    def load_and_count(name: str, required_columns: list[str]) -> tuple[DataFrame, int]:
        table = tables.as_stored(name)
        require_columns(table.columns, required_columns, name)
        row_count = table.count()
        if not row_count:
            log.warning("%s has no rows", name)
        return table, row_count

    teams = validation.build_listed_teams_lookup(
        load_and_count("teams", ["league", "team_id"])[0]
    )

    def validate_table(name: str) -> list[tuple]:
        rules = TABLE_RULES[name]
        table, row_count = load_and_count(name, rules.required)
        failing_rows = (quarantine / name).write_table(
            validation.find_failing_rows(table, rules, teams)
        )
        failure_counts = dict(failing_rows.groupBy("check_name").count().collect())
        return [
            (name, check, row_count, failure_counts.get(check, 0))
            for check in rules.check_names
        ]

    results_by_table = map_concurrently(spark, validate_table, TABLE_RULES)
    schema = (
        "table_name string, check_name string, checked_rows bigint, bad_rows bigint"
    )
    return create_local_dataframe(
        spark, (row for rows in results_by_table.values() for row in rows), schema
    )


def validate_feature_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, gzip: bool = True
) -> DataFrame:
    """Write labelled feature files, read them back with validation, and profile each feature.

    Returns one row per league and feature, with its null count and range. All columns other than
    matchup identifiers and labels are treated as features. `too_small` flags a league with fewer
    than 100 rows. The files are compressed unless `gzip` is false.
    """
    files = feature_files.FeatureFiles(
        Folder.output(spark, out_dir) / "labelled_features"
    )
    files.write(inputs.load_labelled_features(Tables(spark, data_dir)), gzip)
    features = files.read_all(feature_files.LABELLED_COLUMNS)

    profile = materialize(profile_features(features, feature_columns(features.columns)))
    for league, row_count in dict(
        profile.select("league", "row_count").collect()
    ).items():
        feature_files.warn_if_few_rows(league, row_count)
    too_small = (col("row_count") < feature_files.MIN_RELIABLE_ROWS).alias("too_small")
    return profile.select(
        "league",
        "feature_name",
        "row_count",
        too_small,
        "null_count",
        "min_value",
        "max_value",
    )


def matchup_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the requested matchups that have no features to `rejects/`, with the rejection reason.

    The reason is the first that applies: the id is malformed, belongs to no league or to both, or
    one or both teams have no statistics that season. All other ids have features.
    """
    tables = Tables(spark, data_dir)
    played_leagues = matchups.build_played_leagues_lookup(
        inputs.load_team_seasons(tables)
    )
    rejects = matchups.find_rejected_matchups(
        inputs.load_template(tables), played_leagues
    )
    return (Folder.output(spark, out_dir) / "rejects").write_table(rejects)
