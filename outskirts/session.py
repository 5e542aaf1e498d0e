"""SparkSession factory with default configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes, and generated code for 42 columns can exceed that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Connection records compress well, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column operation slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing are left to ``spark-submit`` by default.

    The default settings only affect performance; the jobs produce the same results in any session.
    """
    builder = SparkSession.builder.appName("outskirts").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
