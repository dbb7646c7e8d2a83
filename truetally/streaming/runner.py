"""Start streaming queries with exactly-once writes to the warehouse.

Spark may replay a micro-batch after a restart, always with the same rows and batch id. Every write
is labelled with that id, so tables can skip batches they have already committed.

None of the streams uses a watermark. Rows can arrive weeks late or be dated years ahead, so
future-dated rows would advance the watermark and cause late rows to be dropped.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from truetally.session import SMALL_SPLIT_SETTINGS, default_settings
from truetally.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, str], None]

# State with one entry per row outgrows the heap. RocksDB stores it on executor disks and
# uploads only each batch's changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has its own off-heap write buffer.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    **SMALL_SPLIT_SETTINGS,
}

# Maximum backlog rows per state partition for a new stream. The setting below overrides it.
STATE_PARTITION_ROWS = 1_000_000
STATE_PARTITION_ROWS_SETTING = "spark.truetally.statePartitionRows"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_PARTITIONS_LOCK = threading.RLock()


@contextmanager
def room_for(source: Warehouse, *tables: str) -> Iterator[None]:
    """Scale up shuffle partitions to fit the backlog of `tables` for streams started in this block.

    Spark fixes the number of state partitions when a stream first starts and never splits them.
    Await the stream outside the block so that the session's original setting is restored promptly.
    """
    conf = source.spark.conf
    rows_per_partition = int(
        conf.get(STATE_PARTITION_ROWS_SETTING, str(STATE_PARTITION_ROWS))
    )
    required_partitions = math.ceil(
        sum(map(source.backlog, tables)) / rows_per_partition
    )
    with _SHUFFLE_PARTITIONS_LOCK:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(required_partitions, int(conf.get(_SHUFFLE_PARTITIONS_SETTING))),
        )
        try:
            yield
        finally:
            if original_partitions is None:
                conf.unset(_SHUFFLE_PARTITIONS_SETTING)
            else:
                conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def start(
    updates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    write_batch: BatchWriter,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start the query that maintains `table_name`, resuming from its checkpoint if one exists.

    Args:
        write_batch: writes a micro-batch under the given commit label. It must write to
            `table_name` last.
        every: a processing-time trigger interval, such as `5 minutes`. If omitted, the query
            processes all available data and then stops.
        large_state: whether the state grows with the number of rows rather than the number of days.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{table_name}_batch_{batch_id}"
        if warehouse.table(table_name).has(label):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_path(table_name))
        .trigger(**trigger)
        .foreachBatch(write_idempotently)
    )
    with default_settings(
        updates.sparkSession, _LARGE_STATE_SETTINGS if large_state else {}
    ):
        return writer.start()
