"""Fitting win models with MLlib."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Condition, Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from hoopcast.concurrency import map_concurrently
from hoopcast.functions.draws import DEFAULT_SEED, random_uniform
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import ForestSpec, LogisticSpec, ModelSpec
from hoopcast.models.win_model import WinModel
from hoopcast.operators.labels import class_count_aggregates

ROWS_PER_PARTITION = 40_000
ID_COLUMNS = ("id", "row_no")
FOREST_TASKS_PER_CORE = 2

_active_forest_fits: list[int] = []
_forest_fit_finished = Condition()


def fit_model(
    examples: DataFrame, spec: ModelSpec, preparation: FeaturePreprocessor
) -> WinModel:
    """Fit a model that predicts `result`. Raises ValueError unless both classes are present."""
    return Trainer(examples, preparation).fit(spec)


def fit_models(
    examples: DataFrame, specs: Sequence[ModelSpec], preparation: FeaturePreprocessor
) -> dict[ModelSpec, WinModel]:
    """Fit several models concurrently, reusing the prepared training data across them."""
    return map_concurrently(
        examples.sparkSession, Trainer(examples, preparation).fit, specs
    )


class Trainer:
    """Fits models on the examples with a non-null `result`.

    Examples are counted and checked for both classes, unless the caller has done so and passes
    `row_count`. Logistic models train on all rows. Tree models downsample to about `max_examples`
    rows, using a hash of `id` and `row_no` (whichever exist) or, failing that, of the whole row.
    """

    def __init__(
        self,
        examples: DataFrame,
        preparation: FeaturePreprocessor,
        row_count: int | None = None,
    ):
        self._examples = examples.filter(col("result").isNotNull())
        self._preparation = preparation
        self._row_count = row_count or self._checked_count()
        self._tree_tables, self._lock = {}, Lock()

    def fit(self, spec: ModelSpec) -> WinModel:
        if isinstance(spec, LogisticSpec):
            row_count = self._row_count
            train_df = to_labelled_vectors(self._examples, self._preparation)
            train_df = train_df.coalesce(math.ceil(row_count / ROWS_PER_PARTITION))
        else:
            row_count = min(self._row_count, spec.max_examples)
            train_df = self._tree_table(row_count)
        estimator = spec.estimator(row_count, len(self._preparation.features))
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        is_large_forest = (
            isinstance(spec, ForestSpec) and row_count > ROWS_PER_PARTITION
        )
        with (
            _throttle_forest_fits(row_count, cores)
            if is_large_forest
            else nullcontext()
        ):
            return WinModel(spec, self._preparation, estimator.fit(train_df))

    def _checked_count(self) -> int:
        wins, losses = self._examples.agg(*class_count_aggregates()).first()
        if not (wins and losses):
            raise ValueError(
                f"training needs both classes, not {wins} wins and {losses} losses"
            )
        return wins + losses

    def _tree_table(self, row_count: int) -> DataFrame:
        """Sample, partition and sort deterministically, since MLlib's sampling depends on layout."""
        columns = self._examples.columns
        id_columns = [name for name in ID_COLUMNS if name in columns] or columns
        sample_key = random_uniform("examples", DEFAULT_SEED, *id_columns)
        with self._lock:
            if row_count not in self._tree_tables:
                sampled_df = (
                    self._examples.filter(sample_key < row_count / self._row_count)
                    .repartition(math.ceil(row_count / ROWS_PER_PARTITION), *id_columns)
                    .sortWithinPartitions(
                        *id_columns, "result", *self._preparation.features
                    )
                )
                train_df = to_labelled_vectors(sampled_df, self._preparation)
                self._tree_tables[row_count] = train_df.checkpoint()
            return self._tree_tables[row_count]


@contextmanager
def _throttle_forest_fits(row_count: int, cores: int) -> Iterator[None]:
    """Block while the running forest fits saturate the available cores.

    MLlib caches a sample count and a node id per example and tree until a fit completes. More
    concurrent fits would not run any faster, and would evict each other's cached data.
    """
    num_tasks = min(math.ceil(row_count / ROWS_PER_PARTITION), cores)
    max_tasks = FOREST_TASKS_PER_CORE * cores
    with _forest_fit_finished:
        _forest_fit_finished.wait_for(
            lambda: sum(_active_forest_fits) + num_tasks <= max_tasks
        )
        _active_forest_fits.append(num_tasks)
    try:
        yield
    finally:
        with _forest_fit_finished:
            _active_forest_fits.remove(num_tasks)
            _forest_fit_finished.notify_all()


def to_labelled_vectors(
    examples: DataFrame, preparation: FeaturePreprocessor
) -> DataFrame:
    """Convert examples to the `features` vector and `label` columns that MLlib expects."""
    features = array_to_vector(array(*preparation.inputs())).alias("features")
    return examples.select(features, col("result").alias("label"))
