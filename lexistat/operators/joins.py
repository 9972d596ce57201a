"""Size checks that decide whether a side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Row bound under which a side is broadcast.  A million narrow rows is a few
# tens of megabytes per executor, well inside any executor's memory.
BROADCAST_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Each task stops after ``max_rows + 1`` rows, and what they found is counted in one.
    """
    return df.limit(max_rows + 1).count() <= max_rows
