"""Parquet tables partitioned by day, with atomic partition overwrites."""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from dayzero.concurrency import map_concurrently
from dayzero.functions.checksums import checksum
from dayzero.functions.dates import is_in_days
from dayzero.operators.skew import repartition_by_size
from dayzero.sources.folders import Folder
from dayzero.sources.workspace import register_cleanup

CONTENTS_FILE = "contents.json"

# Maps each day to the [row count, checksum] of its source rows, or None if it has no rows.
Digests = Mapping[date, list[int] | None]


@dataclass(frozen=True)
class DayTable:
    """Definition of a `DayStore` table partitioned by the date column `day` and sorted by `key`."""

    name: str
    schema: str
    day: str
    key: str
    is_bucketed: bool = False


class DayStore:
    """Plain Parquet tables, partitioned by write serial number and then by day.

        <table>/write=00000007/<day>=2026-03-10/   data for a day overwritten by this write
        writes/00000007/contents.json              manifest mapping each day to its current write

    A write is committed when its manifest is published, so it is atomic across days and tables.
    Files that readers may be using are never modified. Concurrent writers are not supported.

    Attributes:
        terms: Settings that the data depends on besides its source, such as the market. Opening a
            store that was written with different settings raises `ValueError`.
        buckets: Number of buckets on `key` in each day partition of a bucketed table.
    """

    def __init__(self, spark: SparkSession, path: str, **terms: str):
        self.spark = spark
        self.terms = terms
        self._folder = Folder(spark, path)
        self._writes = Folder(spark, self._folder.child("writes"))
        manifests = (
            f"{serial}/{CONTENTS_FILE}" for serial in reversed(self._writes.numbered())
        )
        self._newest = next(filter(self._writes.has, manifests), "")
        manifest = (
            json.loads(self._writes.read_text(self._newest)) if self._newest else {}
        )
        if manifest.get("terms", terms) != terms:
            raise ValueError(
                f"{path} was built for {manifest['terms']}, not for {terms}."
            )
        self.buckets: int | None = manifest.get("buckets")
        self._tables: dict[str, dict[str, dict]] = manifest.get("tables", {})

    def require_written(self) -> None:
        """Raise if the store has no committed write, since it would otherwise read as empty."""
        if not self._tables:
            raise LookupError(f"Nothing has been stored in {self._folder.path}.")

    def digests(self, table: DayTable) -> Digests:
        """Return the stored digest for every written day, including days with no rows."""
        entries = self._tables.get(table.name, {})
        return {
            date.fromisoformat(day): entry["digest"] for day, entry in entries.items()
        }

    def changed(
        self, table: DayTable, source: Digests, since: date = date.min
    ) -> Digests:
        """Return the source digests that differ from the stored ones, from `since` onward."""
        stored = self.digests(table)
        days = (day for day in {*stored, *source} if day >= since)
        return {
            day: source.get(day) for day in days if source.get(day) != stored.get(day)
        }

    def replace(
        self,
        changes: Mapping[DayTable, tuple[DataFrame, Digests]],
        buckets: int | None = None,
    ) -> None:
        """Overwrite each table's given day partitions with the matching rows of its DataFrame."""
        if self._tables and not any(digests for _, digests in changes.values()):
            return
        serial = self._writes.next_serial()
        self._writes.write_text(f"{serial}/started", "")

        def write_table(table: DayTable) -> dict[str, dict]:
            df, digests = changes[table]
            target = Folder(
                self.spark, self._folder.child(f"{table.name}/write={serial}")
            )
            if digests:
                df = df.filter(is_in_days(table.day, digests))
                self._write(table, df, row_count(digests), target, buckets)
            nonempty_days = {name.partition("=")[2] for name in target.names()}
            return self._tables.get(table.name, {}) | {
                str(day): {
                    "write": serial if str(day) in nonempty_days else None,
                    "digest": digest,
                }
                for day, digest in digests.items()
            }

        entries = map_concurrently(self.spark, write_table, changes)
        tables = self._tables | {
            table.name: days for table, days in zip(changes, entries)
        }
        manifest = json.dumps(
            {"terms": self.terms, "buckets": buckets, "tables": tables}
        )
        self._writes.publish_text(f"{serial}/{CONTENTS_FILE}", manifest)
        self._newest, self._tables, self.buckets = (
            f"{serial}/{CONTENTS_FILE}",
            tables,
            buckets,
        )

    def has_rows(self, table: DayTable) -> bool:
        """Return whether the table has any non-empty partition."""
        return bool(self._folders(table))

    def read(self, table: DayTable, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default). Filters on the day column also prune partitions."""
        schema = StructType.fromDDL(table.schema)
        paths = [
            path
            for day, path in self._folders(table).items()
            if days is None or day in days
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        root = f"{self._folder.qualified}/{table.name}"
        return self.spark.read.load(paths, "parquet", schema, basePath=root).select(
            schema.names
        )

    def read_bucketed(self, table: DayTable) -> DataFrame:
        """Read an entire bucketed table so that Spark can use its bucketing.

        Spark gets bucketing metadata only from the catalog, so this registers an external table
        that is dropped when the run ends.
        """
        name = self._catalog_name(table)
        self.spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING parquet PARTITIONED BY ({table.day}) "
            f"CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION {_quote_sql_string(self._folder.qualified)}"
        )
        partitions = [
            f"PARTITION ({table.day} = '{day}') LOCATION {_quote_sql_string(path)}"
            for day, path in self._folders(table).items()
        ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")
        return self.spark.table(name).select(StructType.fromDDL(table.schema).names)

    def superseded(self) -> list[str]:
        """Return paths of older writes with no live partitions, for a retention job to expire."""
        live = {
            entry["write"] for days in self._tables.values() for entry in days.values()
        }
        obsolete = [
            n for n in self._writes.numbered() if n < self._newest and n not in live
        ]
        folders = (
            f"{table}/write={serial}" for serial in obsolete for table in self._tables
        )
        return [self._folder.child(name) for name in folders if self._folder.has(name)]

    def _folders(self, table: DayTable) -> dict[date, str]:
        root = f"{self._folder.qualified}/{table.name}"
        return {
            date.fromisoformat(day): f"{root}/write={entry['write']}/{table.day}={day}"
            for day, entry in self._tables.get(table.name, {}).items()
            if entry["write"]
        }

    def _write(
        self,
        table: DayTable,
        df: DataFrame,
        num_rows: int,
        target: Folder,
        buckets: int | None,
    ) -> None:
        """Write one file per day and bucket or, if unbucketed, split each day's files by size."""
        df = df.select(StructType.fromDDL(table.schema).names)
        options = {"compression": "zstd", "path": target.qualified}
        if table.is_bucketed:
            name = self._catalog_name(table)
            writer = repartition_by_size(
                df, num_rows, table.day, pmod(F.hash(table.key), lit(buckets))
            ).write
            writer.partitionBy(table.day).bucketBy(buckets, table.key).sortBy(table.key)
            writer.saveAsTable(name, "parquet", **options)
        else:
            sorted_df = df.hint("rebalance", table.day).sortWithinPartitions(
                table.day, table.key
            )
            sorted_df.write.partitionBy(table.day).save(format="parquet", **options)

    def _catalog_name(self, table: DayTable) -> str:
        """Return a unique external table name. Cleanup drops the table but keeps its data files."""
        spark = self.spark
        name = f"dayzero_{table.name}_{uuid.uuid4().hex}"
        sc = spark.sparkContext
        register_cleanup(lambda: sc._jsc and spark.sql(f"DROP TABLE IF EXISTS {name}"))
        return name


def compute_day_digests(df: DataFrame, day_column: str) -> Digests:
    """Compute a row count and checksum per day, independent of row order and file layout.

    This takes a single scan and shuffles only one row per task and day.
    """
    grouped = df.filter(f"{day_column} IS NOT NULL").groupBy(day_column)
    digests = grouped.agg(F.count("*"), checksum(df.columns)).collect()
    return {day: [count, int(day_checksum)] for day, count, day_checksum in digests}


def row_count(digests: Digests) -> int:
    """Return the total source row count across all days."""
    return sum(digest[0] for digest in digests.values() if digest)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
