"""SparkSession configuration for this library's workloads."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods over 8,000 bytes, which generated code for 29 columns
    # can exceed. With this limit Spark runs such a stage as several small methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "beamsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    The master, resources and ``spark.checkpoint.dir`` are configured by the deployment. The rest
    of the library works with any session.
    """
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll([*{**DEFAULT_SETTINGS, **(settings or {})}.items()])
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
