"""Run streaming queries that write to a store.

Each query's checkpoint is stored alongside its output tables. On restart Spark replays the
unfinished micro-batch. Every sink upserts by key, so a replay neither loses nor duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchform.sources.store import Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume query ``name``, triggered every ``interval`` or by ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
