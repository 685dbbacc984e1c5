"""Row-count thresholds at which operators switch strategy, overridable in the session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows in a broadcast lookup table. Larger tables use a shuffle join with hot keys salted.
BROADCAST_ROWS = ConfigLimit("spark.hoopcast.broadcastRows", 1_000_000)

# Keys with more rows than this are hot keys, which joins and windows split across tasks.
HOT_KEY_ROWS = ConfigLimit("spark.hoopcast.hotKeyRows", 50_000)

# Number of rows each task holds in memory during a large join or aggregation.
TASK_ROWS = ConfigLimit("spark.hoopcast.taskRows", 250_000)
