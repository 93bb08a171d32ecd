"""Helpers for running streaming queries that write to stored tables.

These streams have no watermark: rows can arrive months late and must still be counted. State is
therefore kept on disk in RocksDB and limited by filtering rows ahead of stateful operators. Sinks
upsert each changed key's new value instead of incrementing it, so batch replays are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import is_in_days
from dayzero.functions.expressions import Sql
from dayzero.settings import Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import scratch, written
from dayzero.study import Study

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents streams that start concurrently from unsetting each other's temporary session config.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        every: Trigger interval, such as "1 minute", for a job that runs until it is stopped.
            If unset, the job processes the available files and then returns.
        bytes_per_batch: Maximum input size per micro-batch, which bounds the work per task during
            a backlog. A batch always includes at least one file.
    """

    every: str | None = None
    bytes_per_batch: int = 16 * 2**30

    def study(
        self, spark: SparkSession, data_dir: str, settings: Settings, *table_names: str
    ) -> Study:
        """Create a study that reads the named tables as streams with this rate limit."""
        tables = Tables(spark, data_dir)
        max_bytes = str(self.bytes_per_batch)
        streams = {
            name: tables.stream(name, maxBytesPerTrigger=max_bytes)
            for name in table_names
        }
        return Study(tables.replacing(**streams), settings)


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    pace: Pace,
) -> None:
    """Pass each non-empty micro-batch and its ID to `write_batch`, resuming from the checkpoint."""

    def write_if_not_empty(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated only once, however often `write_batch` reads it.
        with scratch(batch_df.sparkSession, "batch") as path:
            materialized_df = written(batch_df, path)
            if not materialized_df.isEmpty():
                write_batch(materialized_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _STREAM_START_LOCK, _apply_default_conf(
        stream_df.sparkSession, STATE_SETTINGS
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_if_not_empty)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def mirror_stream_to_table(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    pace: Pace,
    withdraw: Sql = "false",
) -> DataFrame:
    """Upsert a streaming aggregation into the stored `current` table and return its rows."""
    table = StoredTable(
        stream_df.sparkSession, f"{output_dir}/current", stream_df.schema, key_columns
    )
    run_stream(
        stream_df,
        lambda batch_df, _: table.upsert(batch_df, withdraw),
        output_dir,
        pace,
    )
    return table.read()


def upsert_days(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Upsert rows whose key starts with `promo_date` and return all rows for the affected days.

    Use this for summaries that a streaming aggregation can't express. The table should be
    partitioned by `promo_date` so that other days are pruned. `changes` is read twice.
    """
    table.upsert(changes.hint("rebalance", "promo_date"))
    return table.read().filter(
        is_in_days("promo_date", collect_promo_dates(changes, "promo_date"))
    )


def collect_promo_dates(df: DataFrame, date_column: str) -> set[date]:
    """Collect the distinct promo dates in `date_column` to the driver."""
    return {value for (value,) in df.select(date_column).distinct().collect()}


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
