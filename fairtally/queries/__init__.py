"""Built-in reports on a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

A report only selects tables and arguments; the operators and jobs do the work. Reports that write
output use a new directory under ``spark.checkpoint.dir``. If a report can be expressed in plain
SQL, ``sql/<report>.sql`` holds the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from fairtally.queries import clustering, items, pickups, raw_text, streams


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions, keyed by name."""
    return {
        name: function
        for module in (raw_text, clustering, pickups, items, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def statements() -> dict[str, str]:
    """Return the SQL statement of each report that has one, keyed by report name."""
    sql_files = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }
