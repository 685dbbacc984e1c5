"""A trained win model, bundled with the preprocessing and metadata needed for inference."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.sql import DataFrame

from hoopcast.functions.probability import sigmoid
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import LogisticSpec, ModelSpec, build_spec
from hoopcast.models.tree_scores import build_tree_scorer
from hoopcast.sources.storage import Folder

METADATA_FILE = "model.json"


@dataclass(frozen=True)
class WinModel:
    spec: ModelSpec
    preparation: FeaturePreprocessor
    classifier: ProbabilisticClassificationModel
    trained_at: str = field(
        default_factory=lambda: datetime.now(UTC).isoformat(timespec="seconds")
    )
    metrics: dict[str, object] = field(default_factory=dict)

    def score(self, df: DataFrame, output_col: str = "pred") -> DataFrame:
        """Add the probability that team 1 wins as `output_col`."""
        if isinstance(self.spec, LogisticSpec):
            # Column arithmetic avoids converting every row to and from MLlib vectors.
            terms = zip(
                self.preparation.inputs(),
                self.classifier.coefficients.toArray().tolist(),
            )
            log_odds = (
                sum(value * weight for value, weight in terms)
                + self.classifier.intercept
            )
            return df.select(*df.columns, (1 - sigmoid(-log_odds)).alias(output_col))
        win_prob = build_tree_scorer(df.sparkSession, self.classifier)(
            *self.preparation.inputs()
        )
        return df.select(*df.columns, win_prob.alias(output_col))

    def weights(self) -> list[float]:
        """Return a logistic model's intercept and coefficients for imputed, unscaled features."""
        intercept, weights = self.classifier.intercept, []
        for name, weight in zip(
            self.preparation.features, self.classifier.coefficients.toArray()
        ):
            mean, stddev = self.preparation.scaling.get(name, (0.0, 1.0))
            weights.append(float(weight) / stddev)
            intercept -= weights[-1] * mean
        return [intercept, *weights]

    def importances(self) -> list[tuple[str, float]]:
        """Rank all features by impurity decrease (trees) or absolute coefficient, highest first."""
        is_linear = isinstance(self.spec, LogisticSpec)
        values = (
            self.classifier.coefficients
            if is_linear
            else self.classifier.featureImportances
        )
        importance = dict.fromkeys(self.preparation.fill_values, 0.0)
        importance.update(
            zip(self.preparation.features, abs(values.toArray()).tolist())
        )
        return sorted(importance.items(), key=lambda item: (-item[1], item[0]))

    def save(self, folder: Folder) -> None:
        """Save the model. Any previously saved model stays loadable until the write completes."""
        classifier_dir = f"classifier-{uuid.uuid4().hex}"
        self.classifier.save((folder / classifier_dir).path)
        metadata = {
            "model_type": self.spec.model_type,
            "settings": asdict(self.spec),
            "feature_names": self.preparation.features,
            "preparation": asdict(self.preparation),
            "trained_at": self.trained_at,
            "metrics": self.metrics,
            "classifier": classifier_dir,
        }
        folder.write_json(METADATA_FILE, metadata)

    @classmethod
    def load(cls, folder: Folder) -> WinModel:
        if not (folder / METADATA_FILE).exists():
            raise FileNotFoundError(f"no model at {folder.path}")
        metadata = folder.read_json(METADATA_FILE)
        spec = build_spec(metadata["model_type"], **metadata["settings"])
        return cls(
            spec,
            FeaturePreprocessor(**metadata["preparation"]),
            spec.model_class.load((folder / metadata["classifier"]).path),
            metadata["trained_at"],
            metadata["metrics"],
        )
