"""Jobs on the caller's own files, labels, models and teams. The files are made up for the tests."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hoopcast.models import leagues
from hoopcast.plans import submissions
from tests.support import to_pandas


def write_feature_files(folder, df: pd.DataFrame) -> str:
    (folder / "league=W").mkdir(parents=True)
    df.to_csv(folder / "league=W" / "own.csv", index=False, lineterminator="\r\n")
    return str(folder)


@pytest.fixture(scope="module")
def table():
    pairs = pd.DataFrame(
        combinations(range(40, 0, -1), 2), columns=["team1_id", "team2_id"]
    )
    pace, noise = np.random.default_rng(1).normal(size=(2, len(pairs)))
    return pairs.assign(
        season=2020, pace=pace, noise=noise, result=(pace > 0.5).astype(int)
    )


@pytest.fixture(scope="module")
def files(table, tmp_path_factory):
    return write_feature_files(tmp_path_factory.mktemp("features"), table)


def test_prediction_job_preserves_supplied_labels(spark, files, table, empty_dir):
    scored = to_pandas(
        submissions.predict_submission(spark, empty_dir, features_dir=files)
    )
    assert scored.result.sum() == table.result.sum()
