"""A versioned result table that supports overwrites and upserts with concurrent readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dayzero.functions.expressions import Sql, named_columns
from dayzero.operators.joins import union_by_name
from dayzero.sources.folders import SERIAL_DIGITS, Folder

FULL = "full"
CHANGES = "changes"
# A compacted change set supersedes the versions since the base version at the end of its name.
BASE_VERSION_SEPARATOR = "-after-"
# Maximum number of change sets to merge on read.
MAX_CHANGE_SETS = 16
CHANGE_COLUMNS = StructType().add("_version", "long").add("_withdrawn", "boolean")


class StoredTable:
    """A merge-on-read table of immutable, numbered versions, each written by a plain Spark job.

    A version is either a full snapshot or a change set, and is committed once Spark writes its
    `_SUCCESS` marker. A failed write therefore leaves the table unchanged, and files that readers
    may be using are never modified. Concurrent writers are not supported.

    `partition` must be one of the key columns and enables partition pruning on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        partition: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._format = file_format
        self._partition = partition

    @classmethod
    def publish(
        cls, rows: DataFrame, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table at `path` with `rows` and read it back."""
        table = cls(rows.sparkSession, path, rows.schema, file_format=file_format)
        table.replace(rows)
        return table.read()

    @classmethod
    def latest(
        cls, spark: SparkSession, path: str, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows of a Parquet table, inferring its schema.

        `key` is required for tables that receive upserts.
        """
        versions = cls(spark, path, StructType())._live_versions()
        if not versions:
            raise LookupError(f"No table has been published at {path}.")
        return cls(
            spark, path, spark.read.parquet(f"{path}/{versions[-1]}").schema, key
        ).read()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        versions = self._live_versions()
        if not versions:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(nulls).limit(0)
        if len(versions) == 1:
            return self._load(versions, self._schema)
        return (
            self._newest(versions)
            .filter("_withdrawn IS NOT TRUE")
            .select(*self._schema.names)
        )

    def replace(self, rows: DataFrame, digest: str | None = None) -> None:
        """Overwrite the table with `rows`. `digest` identifies the inputs they were built from."""
        kind = f"{digest}-{FULL}" if digest else FULL
        self._write(rows.select(*self._columns()), self._folder.next_serial(), kind)

    def comes_from(self, digest: str) -> bool:
        """Return whether the last committed write was a `replace` with this input digest."""
        return [name[SERIAL_DIGITS:] for name in self._live_versions()] == [
            f"-{digest}-{FULL}"
        ]

    def upsert(self, rows: DataFrame, withdraw: Sql = "false") -> None:
        """Upsert `rows`, which must have one row per key. The operation is idempotent.

        Keys whose row matches the `withdraw` condition are deleted.
        """
        self._require_key()
        is_deleted = f"({withdraw}) IS TRUE"
        versions = self._live_versions()
        if not versions:
            self.replace(rows.filter(f"NOT ({is_deleted})"))
            return
        serial = self._folder.next_serial()
        metadata_columns = named_columns(_version=f"{serial}L", _withdrawn=is_deleted)
        self._write(rows.select(*self._columns(), *metadata_columns), serial, CHANGES)
        if len(versions) >= MAX_CHANGE_SETS:
            self._merge_recent()

    def superseded(self) -> list[str]:
        """Return version paths that new readers no longer need, for a retention job to expire."""
        live = self._live_versions()
        older = [name for name in self._folder.numbered() if live and name < live[0]]
        return [self._folder.child(name) for name in older if name not in live]

    def _merge_recent(self) -> None:
        """Compact the newest versions, stopping before one that exceeds their combined size.

        This limits write amplification: a version is rewritten only once newer changes reach its
        size, so upsert cost scales with the incoming data rather than the table size.
        """
        live = self._live_versions()
        sizes = [self._folder.bytes_in(name) for name in live]
        count = next(
            (n for n in range(2, len(live)) if sizes[n] > sum(sizes[:n])), len(live)
        )
        if count == len(live):
            self.replace(self.read())
        else:
            kind = f"{CHANGES}{BASE_VERSION_SEPARATOR}{live[count][:SERIAL_DIGITS]}"
            self._write(self._newest(live[:count]), self._folder.next_serial(), kind)

    def _newest(self, versions: list[str]) -> DataFrame:
        """Return the latest row per key across `versions`, including tombstones."""
        self._require_key()
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY _version DESC)"
        rows = self._load(
            versions, StructType(self._schema.fields + CHANGE_COLUMNS.fields)
        )
        return (
            rows.select("*", *named_columns(_age=row_num))
            .filter("_age = 1")
            .drop("_age")
        )

    def _load(self, versions: list[str], schema: StructType) -> DataFrame:
        paths = [self._folder.child(name) for name in versions]
        # Partition discovery supports only one root directory per read.
        groups = paths if self._partition else [paths]
        dfs = (
            self._spark.read.load(g, self._format, schema, mode="FAILFAST")
            for g in groups
        )
        return union_by_name(*dfs).select(*(f"`{name}`" for name in schema.names))

    def _require_key(self) -> None:
        if not self._key:
            raise ValueError(
                f"Changes to {self._folder.path} can't be merged without its key."
            )

    def _columns(self) -> list[Column]:
        """Return the columns cast to their declared types, so all versions share one schema."""
        return [col(f"`{field.name}`").cast(field.dataType) for field in self._schema]

    def _live_versions(self) -> list[str]:
        """Return the latest committed snapshot and the live change sets after it, newest first."""
        versions, base_serial = [], None
        for name in reversed(self._folder.numbered()):
            is_compacted = base_serial and name[:SERIAL_DIGITS] > base_serial
            if not is_compacted and self._folder.has(f"{name}/_SUCCESS"):
                versions.append(name)
                base_serial = name.partition(BASE_VERSION_SEPARATOR)[2]
                if name.endswith(FULL):
                    break
        return versions

    def _write(self, rows: DataFrame, serial: str, kind: str) -> None:
        (
            rows.write.format(self._format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(self._folder.child(f"{serial}-{kind}"), partitionBy=self._partition)
        )
