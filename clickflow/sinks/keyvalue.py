"""Export of keyed results to an external key-value store (for example Redis).

The store client is created per partition by a caller-supplied factory, so connections are
opened on the executors, reused for a whole partition and closed at its end, and writes go
out in pipelined batches. Values written are absolute (``hset``), so re-running an export
after a failure leaves the store as a single run would.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def export_hash_fields(df: DataFrame, client_factory: Callable[[], Any], key_col: str = "store_key",
                       field_col: str = "field", value_col: str = "value", batch_size: int = 500) -> None:
    """``hset(key, field, value)`` for every row, one client per partition.

    ``client_factory()`` must return an object with ``hset(key, field, value)``; when it
    also has ``pipeline()`` (as redis-py clients do) writes are sent in batches.
    """
    def write_partition(rows) -> None:
        client = client_factory()
        sink = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for row in rows:
            sink.hset(row[key_col], row[field_col], row[value_col])
            pending += 1
            if pending >= batch_size and sink is not client:
                sink.execute()
                pending = 0
        if sink is not client:
            sink.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    df.select(key_col, field_col, value_col).foreachPartition(write_partition)
