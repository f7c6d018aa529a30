"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from fairtally.plans.staging import CLEANUP_SETTING

RECOMMENDED_SETTINGS = {
    # Delete checkpoint files once no DataFrame references them.
    CLEANUP_SETTING: "true",
    # Capturing a Python call site per column expression dominates short micro-batches' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default cache of 100 generated classes, forcing a full recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the launcher sets the master."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
