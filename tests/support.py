"""Shared test helpers."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopcast.definitions import load_sql_definition
from hoopcast.schemas import TABLE_SCHEMAS

STREAMING_TABLES = ["regular_results", "tourney_results", "box_scores", "csv_lines"]

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class StreamingDataFolder:
    """A data folder whose streaming tables start as empty directories."""

    def __init__(self, folder: Path, tables: dict, streaming_tables=STREAMING_TABLES):
        self.path = str(folder)
        for name in TABLE_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name not in streaming_tables:
                self.add(name, tables.get(name, []))

    def add(self, name: str, rows: list[dict]) -> None:
        table_dir = Path(self.path, f"{name}.parquet")
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against a data folder in DuckDB."""
    return run_sql(data_dir, load_sql_definition(name))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = list(map(str, path.glob("*.parquet") if path.is_dir() else [path]))
            if files:
                connection.read_parquet(files).create_view(table)
            else:
                connection.register(table, make_arrow_table(table, []))
        return connection.sql(query).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a result to pandas, casting timestamps to integers to avoid time zone effects."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results have the same column order and the same rows in any order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if len(expected):
        sort_columns = sorted(
            expected.columns, key=lambda column: expected[column].dtype.kind == "f"
        )
        actual = actual.sort_values(sort_columns, ignore_index=True)
        expected = expected.sort_values(sort_columns, ignore_index=True)
        differing = [
            column
            for column in sort_columns
            if not actual[column].equals(expected[column])
        ]
        pd.testing.assert_frame_equal(
            actual[differing],
            expected[differing],
            check_dtype=False,
            rtol=1e-12,
            atol=tolerance,
        )


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run the action and return its total shuffle write as (records, bytes)."""
    stages = collect_stage_metrics(spark, action)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics for each stage of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages first. They did no work, so can be ignored.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def make_small_task_session(
    spark: SparkSession, rows_per_task: int = 20
) -> SparkSession:
    """Clone the session, limiting large joins to `rows_per_task` rows per task."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.hoopcast.") or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.hoopcast.taskRows", rows_per_task)
    return session


def make_game(row_no: int, winner: int, loser: int, **overrides) -> dict:
    """Build a game result row with realistic defaults, replaced by any `overrides`."""
    return {
        "row_no": row_no,
        "league": "M",
        "season": 2020,
        "day_num": row_no,
        "w_team_id": winner,
        "w_score": 70,
        "l_team_id": loser,
        "l_score": 60,
        "w_loc": "H",
        "num_ot": 0,
        "loaded_at": datetime(2020, 1, 1, tzinfo=UTC),
        **overrides,
    }


def pairwise_auc(labels, pred) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    labels = np.asarray(labels)
    pred = np.asarray(pred)
    score_diffs = pred[labels == 1][:, None] - pred[labels == 0]
    return ((np.sign(score_diffs) + 1) / 2).mean()


def log_loss(labels, pred) -> float:
    return -np.log(
        np.maximum(np.where(np.asarray(labels) == 1, pred, 1 - pred), 1e-15)
    ).mean()


def fit_reference_logistic(features, labels, c_value: float = 1.0) -> np.ndarray:
    """Fit an L2-regularised logistic regression to machine precision; return intercept and weights."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1 / c_value] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        pred = predict_logistic(features, weights)
        hessian = design.T * (pred * (1 - pred)) @ design + penalty
        gradient = design.T @ (pred - np.asarray(labels)) + penalty @ weights
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def predict_logistic(features, weights: np.ndarray) -> np.ndarray:
    log_odds = weights[0] + np.asarray(features, float) @ weights[1:]
    return np.exp(-np.logaddexp(0, -log_odds))


def standardized(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Mean-impute and scale `df` using the means and population standard deviations of `train_df`."""
    means = train_df.mean()
    stddevs = train_df.fillna(means).std(ddof=0)
    return ((df - means) / stddevs.where(stddevs >= 1e-9, 1)).fillna(0)


def reference_backtest(games: pd.DataFrame, features: list[str]) -> pd.DataFrame:
    """Evaluate each season after a league's first with a logistic model trained on prior seasons."""
    games, rows = games.fillna(0), []
    for (league, season), test in games.groupby(["league", "season"]):
        train = games[(games.league == league) & (games.season < season)]
        if len(train):
            weights = fit_reference_logistic(
                standardized(train[features], train[features]), train.result
            )
            pred = predict_logistic(
                standardized(test[features], train[features]), weights
            )
            metrics = ((pred - test.result) ** 2).mean(), log_loss(test.result, pred)
            rows.append((league, season, len(train), len(test), *metrics))
    columns = ["league", "season", "train_rows", "test_rows", "brier", "log_loss"]
    return pd.DataFrame(rows, columns=columns)


@contextmanager
def started(jobs: Mapping[str, Callable[[], object]]) -> Iterator[dict[str, Future]]:
    """Run jobs in a thread pool, since a single job on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(8)
    try:
        yield {name: pool.submit(job) for name, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)
