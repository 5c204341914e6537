"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a SparkSession.

    ``master`` and ``memory`` (the driver JVM heap size) are intended for local runs, which default
    to one shuffle partition per core. If omitted, the values passed to ``spark-submit`` apply.
    """
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = builder.config(map=spark_conf).getOrCreate()
    if (
        master
        and master.startswith("local")
        and _SHUFFLE_PARTITIONS_KEY not in spark_conf
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
