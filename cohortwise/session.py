"""SparkSession creation and the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

# These settings affect query plans but not results.
PLAN_SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes, a size rule chains and distance expressions easily reach.
    # With this limit, Spark splits the generated code into smaller methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parquet page skipping uses each value of an IN list up to this size, but only the min and max of longer lists.
    IN_FILTER_THRESHOLD_KEY: "128",
}

RECOMMENDED_SETTINGS = {
    **PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended defaults."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("cohortwise").config(map=config).getOrCreate()
    # Streaming queries keep a state store per shuffle partition; the default of 200 overloads a single machine.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def apply_plan_settings(spark: SparkSession) -> SparkSession:
    """Apply ``PLAN_SETTINGS`` to an existing session without overriding values that are already set."""
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return the settings for running in local mode on ``cores`` cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        _SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
