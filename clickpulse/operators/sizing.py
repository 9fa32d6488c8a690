"""Broadcasting small tables only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root

# A side table at or under this many rows is broadcast; beyond it the join shuffles both sides.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``table`` in the shared checkpoint folder, count it, and mark it for
    broadcast only when it has at most ``max_rows`` rows.

    The tables this is used for are bounded by the time span of the data (one row per window
    or per sorted run), not by its volume, but the bound is checked rather than assumed.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint(eager=True)
    return F.broadcast(table) if table.count() <= max_rows else table
