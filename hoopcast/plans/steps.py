"""Pipeline steps shared by several jobs. Each writes data or reports to the job's output folder."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from hoopcast.concurrency import map_concurrently, run_concurrently
from hoopcast.functions.ids import canonical_id
from hoopcast.functions.probability import complement_if
from hoopcast.models import leagues
from hoopcast.models.leagues import filter_league
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import ForestSpec, LogisticSpec
from hoopcast.models.training import Trainer, fit_model
from hoopcast.models.win_model import WinModel
from hoopcast.operators import evaluation, forecasts, labels, splits, tournaments
from hoopcast.operators.matchups import ID_PART_TYPES
from hoopcast.operators.rows import union_all
from hoopcast.operators.skew import estimate_task_count
from hoopcast.plans import inputs
from hoopcast.schemas import FEATURES, feature_columns, require_columns
from hoopcast.sources.feature_files import FeatureFiles
from hoopcast.sources.reports import write_report
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.submissions import write_league_submissions
from hoopcast.sources.tables import Tables

log = logging.getLogger(__name__)

SUBMISSION_FOREST = ForestSpec(trees=50)
MIN_SUBMISSION_ROWS = 20
TOP_FEATURES = 10


def write_features(tables: Tables, out: Folder) -> DataFrame:
    """Write the feature files to `features/` and read them back as one DataFrame."""
    feature_files = FeatureFiles(out / "features")
    feature_files.write(inputs.features(tables))
    return feature_files.read_all()


def label_feature_files(
    tables: Tables, out: Folder, features_dir: str | None
) -> DataFrame:
    """Load the feature files with their `result` label, building them if `features_dir` is None.

    An existing `result` column is preserved. Only files without one are labelled from game outcomes.
    """
    if features_dir is None:
        feature_dfs = [write_features(tables, out)]
    else:
        feature_dfs = (
            FeatureFiles(Folder(tables.spark, str(features_dir))).read_each().values()
        )
    if tables.data_dir is None:
        for df in feature_dfs:
            require_columns(
                df.columns, ["result"], "without games to label it, a feature file"
            )
    return union_all(
        (
            df
            if "result" in df.columns
            else labels.add_result_labels(df, inputs.load_outcomes(tables))
        )
        for df in feature_dfs
    )


def complete_labels(
    labelled_df: DataFrame, out: Folder, target: Folder | None = None
) -> DataFrame:
    """Randomly fill missing `result` labels, ensure both classes per league, and report label sources.

    The output is partitioned by league and written to `target`, or to a scratch folder by default.
    """
    folder = target or Folder.scratch(out.spark)
    filled_df = labels.fill_missing_labels_randomly(labelled_df)
    completed_df = folder.write_table(filled_df, "league")
    label_summary = write_report(
        out, "labels", labels.summarize_label_sources(completed_df)
    )
    if not all(row["wins"] and row["losses"] for row in label_summary):
        completed_df = labels.randomize_single_class_labels(completed_df)
        if target:
            completed_df = target.write_table(materialize(completed_df), "league")
        write_report(out, "labels", labels.summarize_label_sources(completed_df))
    return completed_df


def materialize_folds(
    labelled_df: DataFrame, folds: int, test_share: float, seed: int
) -> DataFrame:
    """Assign each row a stratified `fold` (0 for holdout), materialized for repeated training passes."""
    if folds < 2 or not 0 < test_share < 1:
        raise ValueError(
            "cross-validation needs two folds or more, and a test share within 0 to 1"
        )
    return splits.stratified_folds(
        materialize(labelled_df, "league"), folds, test_share, seed
    )


def build_pairing_features(
    teams: DataFrame, features: DataFrame, out: Folder
) -> DataFrame:
    """Write all tournament pairings joined to their features, and report the unmatched count."""
    return _join_pair_features(tournaments.pairings(teams), features, out).drop(
        "season"
    )


def predict_team_lists(
    team_lists_df: DataFrame,
    features: DataFrame,
    models: Mapping[str, WinModel],
    out: Folder,
) -> DataFrame:
    """Predict the lower team id's win probability for each pair of teams within a list.

    `team_lists_df` has `team_id` and the key columns that identify a list, including league and
    season. Rows with nulls are dropped and teams are deduplicated. Pairs without features or a
    model are skipped. Raises `ValueError` if no team remains.
    """
    teams = materialize(team_lists_df.dropna().distinct())
    list_keys = team_lists_df.drop("team_id").columns
    if teams.isEmpty():
        raise ValueError("the list of teams is empty")
    pairs_df = tournaments.pairs_within(teams, list_keys)
    pair_count = tournaments.count_pairs(teams, list_keys)
    matched_df = _join_pair_features(pairs_df, features, out, pair_count).filter(
        col("feature_id").isNotNull()
    )
    pred = complement_if(col("flipped"), col("pred")).alias("pred")
    return leagues.score_leagues(matched_df, models).select(
        *list_keys, "id", "feature_id", pred
    )


def _join_pair_features(
    pairs_df: DataFrame, features: DataFrame, out: Folder, count: int = 0
) -> DataFrame:
    pairs_df = (out / "pairings").write_table(
        tournaments.pairing_features(pairs_df, features, count)
    )
    unmatched_count = count_if(col("feature_id").isNull()).alias("without_features")
    write_report(
        out,
        "pairings",
        pairs_df.groupBy("league").agg(F.count("*").alias("pairs"), unmatched_count),
    )
    return pairs_df


def filter_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(col("split") == split)


def report_holdout(scored_df: DataFrame, out: Folder) -> dict[str, dict]:
    """Report accuracy, log loss and ROC AUC for both splits, and return the test metrics by league."""
    metrics = write_report(
        out,
        "model_quality",
        evaluation.compute_metrics(
            evaluation.to_outcome_counts(scored_df), ["league", "split"]
        ),
    )
    return {row["league"]: row for row in metrics if row["split"] == "test"}


def fit_logistic_models(labelled_df: DataFrame) -> dict[str, WinModel]:
    """Fit a logistic regression per league on played matchups, standardizing over all matchups."""
    league_sizes = leagues.find_trainable_leagues(labelled_df)

    def train_league(league: str) -> WinModel:
        league_df = filter_league(labelled_df, league)
        preprocessor = FeaturePreprocessor.standardized(league_df, FEATURES)
        return Trainer(league_df, preprocessor, league_sizes[league]).fit(
            LogisticSpec()
        )

    return map_concurrently(labelled_df.sparkSession, train_league, league_sizes)


def train_and_publish(
    labelled_df: DataFrame,
    out: Folder,
    forest_spec: ForestSpec = SUBMISSION_FOREST,
    test_share: float = splits.TEST_SHARE,
) -> DataFrame:
    """Train random forests on fully labelled matchups, and write the models, reports and submissions."""
    feature_cols = feature_columns(labelled_df.columns)
    split_df, median_imputers, league_sizes = run_concurrently(
        out.spark,
        lambda: splits.stratified_split(labelled_df, test_share, forest_spec.seed),
        lambda: FeaturePreprocessor.medians(labelled_df, feature_cols),
        lambda: labelled_df.groupBy("league").count().collect(),
    )
    eligible_leagues = sorted(
        league for league, size in league_sizes if size >= MIN_SUBMISSION_ROWS
    )
    trained, fallbacks = _train_or_load_submission_forests(
        split_df, eligible_leagues, median_imputers, forest_spec, out
    )
    models = trained | fallbacks

    scored_df = leagues.score_leagues(split_df, models).drop(*feature_cols)
    scored_df = (out / "scores").write_table(scored_df)
    submission_df = scored_df.select(
        "league",
        "id",
        canonical_id(*ID_PART_TYPES).alias("submission_id"),
        "played",
        "split",
        complement_if(labels.is_higher_id_first(), col("pred")).alias("pred"),
    )
    run_concurrently(
        out.spark,
        lambda: leagues.save_models(trained, out, report_holdout(scored_df, out)),
        lambda: write_report(
            out, "top_features", leagues.rank_feature_importances(models, TOP_FEATURES)
        ),
        lambda: write_report(
            out, "predictions", forecasts.count_predictions(submission_df)
        ),
        lambda: write_league_submissions(submission_df, out, id_column="submission_id"),
        lambda: _report_duplicate_ids(scored_df, out),
    )
    return submission_df


def _report_duplicate_ids(scored_df: DataFrame, out: Folder) -> None:
    """Report the number of duplicate submission ids.

    A pair requested in both team orders is written twice under the same canonical id.
    """
    ids_df = scored_df.select(canonical_id(*ID_PART_TYPES).alias("id"))
    # Ids are mostly unique, so partial aggregation before the shuffle would hold nearly all in memory.
    if num_partitions := estimate_task_count(out.spark, scored_df.count()):
        ids_df = ids_df.repartition(num_partitions, "id")
    duplicate_count = ids_df.groupBy("id").count().filter(col("count") > 1).count()
    write_report(out, "repeated_ids", [{"repeated_ids": duplicate_count}])
    if duplicate_count:
        log.warning("%d ids occur more than once in the submission", duplicate_count)


def _train_or_load_submission_forests(
    rows: DataFrame,
    eligible_leagues: Sequence[str],
    median_imputers: Mapping[str, FeaturePreprocessor],
    forest_spec: ForestSpec,
    out: Folder,
) -> tuple[dict[str, WinModel], dict[str, WinModel]]:
    """Return the newly trained forests, and saved fallback models for leagues whose training failed."""
    errors = {}

    def train_league(league: str) -> WinModel | None:
        try:
            return fit_model(
                filter_split(filter_league(rows, league), "train"),
                forest_spec,
                median_imputers[league],
            )
        except leagues.MODEL_ERRORS as error:
            log.exception("training failed for league %s", league)
            errors[league] = error
            return None

    training_results = map_concurrently(out.spark, train_league, eligible_leagues)
    trained = {league: model for league, model in training_results.items() if model}
    fallbacks = leagues.load_models(out, ForestSpec.model_type, errors)
    if errors and not (trained or fallbacks):
        raise ExceptionGroup("no league has a model", list(errors.values()))
    return trained, fallbacks
