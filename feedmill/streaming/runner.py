"""Start streaming queries and await their termination.

Checkpoints are stored in the lake, so rerunning a job resumes it. Spark may replay the last
micro-batch after a restart; every sink here is idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedmill.session import scoped_settings, get_unset_settings
from feedmill.sinks.lake import Lake

# These jobs accept arbitrarily late data, so keep their state on disk instead of on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def on_changes(
    stream: DataFrame, store: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``store`` with each batch's new or updated rows."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: store(batch_df)
    )


def run_streams(
    lake: Lake, writers: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    """Run named streams over all available data or, given a trigger interval, until one stops.

    If one stream fails, the others are stopped and its error is raised.
    """
    spark = lake.spark
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        with scoped_settings(
            spark, get_unset_settings(spark, _ROCKSDB_STATE_STORE_CONF)
        ):
            for name, writer in writers.items():
                checkpoint_path = lake.path("checkpoints", name)
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
        while active_queries and (not every or len(active_queries) == len(writers)):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
