"""Shuffles whose tasks stay about the same size however large a table is.

Grouping rows that hardly ever repeat gains nothing from combining them before
the shuffle: each task would hold nearly all of its input in memory.  Such rows
are dealt out by their keys first, to as many tasks as the table needs, and
grouped where they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a table that one task receives, about.
TASK_ROWS = 1_000_000


def task_count(df: DataFrame) -> int:
    """Number of tasks that get about ``TASK_ROWS`` rows of ``df`` each; on small tables, as many as run at once."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
