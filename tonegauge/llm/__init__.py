"""Text corpus preparation for LLM training: filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this subpackage.
"""

from pyspark import cloudpickle

import tonegauge

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tonegauge)
