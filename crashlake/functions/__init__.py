"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation with no Python in the
data path.
"""

from crashlake.functions.counts import casualty_count, injuries_agree, leading_integer
from crashlake.functions.defaults import null_if_empty, unknown_if_blank
from crashlake.functions.keys import surrogate_key
from crashlake.functions.slots import packed_slots
from crashlake.functions.timestamps import event_time

__all__ = [
    "casualty_count",
    "event_time",
    "injuries_agree",
    "leading_integer",
    "null_if_empty",
    "packed_slots",
    "surrogate_key",
    "unknown_if_blank",
]
