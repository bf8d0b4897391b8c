"""SparkSession configuration tuned for these jobs. None of the settings affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and reuse it across queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# The cluster's configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    # Cell-level stages are compute-heavy on small inputs, so limit AQE partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Query plans embed the grid's lookup tables, so verbose explain output is slow to generate.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the settings above and any ``overrides``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
