"""Spark session configuration for the CLI. Jobs can also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding supports predicate pushdown on arrival timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one writer open per league partition so that write tasks avoid sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build and compile many similar plans; these three settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resource settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("hoopcast")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return the Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even small ones are worth reading in parallel.
        "spark.sql.files.openCostInBytes": "256k",
    }
