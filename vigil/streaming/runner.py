"""Running streams to completion and idempotent per-batch writes."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def with_retries(action: Callable[[], None], retries: int = 3, backoff_s: float = 0.5) -> None:
    """Run a write, retrying a failure up to ``retries`` times."""
    for i in range(retries + 1):
        try:
            action()
            return
        except Exception:
            if i == retries:
                raise
            time.sleep(backoff_s * (2 ** i))


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=N``, replacing a replayed batch."""
    w = df.write.mode("overwrite")
    path = f"{folder}/batch_id={batch_id}"
    if fmt == "text":
        w.text(path)
    else:
        w.format(fmt).save(path)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has processed everything."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 300.0) -> int:
    """Stop a running query once it has committed ``batches`` micro-batches."""
    start = time.time()
    while time.time() - start < timeout_s:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
