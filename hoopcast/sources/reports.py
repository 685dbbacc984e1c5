"""Log a job's summary metrics and write them under `reports/`."""

import logging

from pyspark.sql import DataFrame

from hoopcast.sources.storage import Folder

log = logging.getLogger(__name__)


def write_report(
    output_dir: Folder, name: str, metrics: DataFrame | list[dict]
) -> list[dict]:
    """Log, write and return a small summary, such as one row per league or feature."""
    if isinstance(metrics, DataFrame):
        metrics = [row.asDict(recursive=True) for row in metrics.collect()]
    for record in metrics:
        log.info("%s: %s", name, record)
    (output_dir / "reports").write_json(f"{name}.json", metrics)
    return metrics
