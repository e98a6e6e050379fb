"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with a UTC time zone. If `master` is omitted, the `spark-submit` setting applies."""
    builder = (
        SparkSession.builder.appName("hazecast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Every micro-batch compiles the same plans, and the default codegen cache is too small to hold them all.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config(map=spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
