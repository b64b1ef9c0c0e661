"""Built-in jobs and reports, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the service's tables as ``<name>.parquet`` and is treated as read-only. Queries
that write output use a new directory under ``spark.checkpoint.dir`` and return the written data.
Use the command line or ``tonegauge.plans`` to run the same jobs on custom paths.

Each ``*_sql`` module holds reference DuckDB SQL for its sibling module; tests compare the results.
"""

import importlib
import pkgutil

from tonegauge.queries.common import Query


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: member
        for module in map(importlib.import_module, module_names)
        for name, member in vars(module).items()
        if hasattr(member, "output_schema")
    }
