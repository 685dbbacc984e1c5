"""Tests that vectorized tree scoring matches MLlib's probabilities."""

from unittest.mock import patch

import numpy as np
import pytest

from hoopcast.models import tree_scores
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import BoostingSpec, ForestSpec
from hoopcast.models.training import fit_model, to_labelled_vectors

MODEL_SPECS = {
    "deep forest": ForestSpec(trees=9, max_depth=30),
    "forest without splits": ForestSpec(trees=3, max_depth=0),
    "boosting": BoostingSpec(rounds=4),
}


@pytest.mark.parametrize("spec", MODEL_SPECS.values(), ids=MODEL_SPECS)
def test_vectorized_scoring_matches_mllib(spark, capsys, spec):
    label_expr = "int(sin(id) + id % 5 / 4 > 2 * cos(3 * id)) result"
    train_df = spark.range(600).selectExpr("sin(id) lead", "id % 5 seed", label_expr)
    model = fit_model(train_df, spec, FeaturePreprocessor.zeros(["lead", "seed"]))

    # Half-integer seeds fall exactly on the split thresholds between integer seeds.
    edge_case_expr = "array(sin(id), NULL, double('nan'), double('inf'), double('-inf'))[int(id % 5)] lead"
    test_df = spark.range(500).selectExpr(
        edge_case_expr, "id % 11 / 2 seed", label_expr
    )
    scored = model.score(test_df)
    scored.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out

    mllib_rows = model.classifier.transform(
        to_labelled_vectors(test_df, model.preparation)
    ).collect()
    expected = [row.probability[1] for row in mllib_rows]
    assert [row.pred for row in scored.collect()] == pytest.approx(
        expected, rel=0, abs=1e-15
    )


def test_default_depth_trees_are_scored_without_traversal(spark):
    df = spark.range(1003).selectExpr(
        "sin(id) lead", "int(sin(id) > 2 * cos(id * id)) result"
    )
    model = fit_model(df, ForestSpec(trees=5), FeaturePreprocessor.zeros(["lead"]))
    nodes = tree_scores._extract_nodes(spark, model.classifier, boosted=False)
    assert nodes.depths.max() == ForestSpec.max_depth
    with patch.object(tree_scores, "_walk") as mock_walk:
        raw_predictions = tree_scores._sum_leaf_values(
            nodes, [df.toArrow()["lead"].combine_chunks()]
        )
    assert not mock_walk.called

    mllib_rows = model.classifier.transform(
        to_labelled_vectors(df, model.preparation)
    ).collect()
    assert np.array_equal(
        raw_predictions, [row.rawPrediction.toArray() for row in mllib_rows]
    )
