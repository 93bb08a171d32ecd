"""Manifest-based storage for export results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from dayzero.functions.expressions import named_columns
from dayzero.sources.folders import Folder
from dayzero.sources.line_mark import LineMark
from dayzero.sources.stored_table import StoredTable

# `checked_in` is the last attempt that computed the campaign or found it unaffected by new lines.
MANIFEST_SCHEMA = """
    campaign_id STRING, promo_date DATE, refresh_action STRING, computed_as_of DATE, attempt INT,
    batch STRING, sections ARRAY<STRING>, checked_in INT
"""
PAGES = "pages"
# Name pages by hash, since campaign IDs may be too long for a directory or differ only in case.
PAGE_NAME = "sha1(campaign_id)"
PAGE_FILE_PATTERN = f"runs/([0-9]+/[0-9]+)/{PAGES}/page=([0-9a-f]+)/[^/]+$"
# Sentinel for the most recent attempt. Real attempts are numbered from 1.
LATEST = 0


class ResultStore:
    """Store for per-campaign sections, which are upserted by campaign, and program-wide tables.

        runs/<attempt>/<wave>/<section>   rows for the campaigns computed in one batch
        runs/<attempt>/<wave>/pages       a directory with one JSON file for each of those campaigns
        runs/<attempt>/mark.json          the attempt's order line watermark
        runs/<attempt>/report.json        the attempt's run report
        manifest                          maps each stored campaign to the batch holding its rows
        tables/<name>                     the campaign list and program totals

    A campaign is added to the manifest only after all its sections are written, and all reads go
    through the manifest. Readers never see a partially written campaign, and a recomputed campaign
    switches to its new rows atomically across all sections, even those where it now has no rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._runs = Folder(spark, f"{self.path}/runs")
        self._manifest = StoredTable(spark, f"{self.path}/manifest", MANIFEST_SCHEMA)
        self._schemas: dict[str, StructType] = {}
        self._open()

    def start_attempt(self, description: str, watermark: LineMark) -> str:
        """Reserve the next attempt's directory, save its watermark and return its ID."""
        attempt_id = self._runs.next_serial()
        self._runs.write_text(f"{attempt_id}/started.json", description)
        self._runs.publish_text(f"{attempt_id}/mark.json", watermark.to_json())
        return attempt_id

    def marks(self) -> dict[int, LineMark]:
        """Return the watermarks for `LATEST` and for each attempt referenced by `checked_in`.

        A missing watermark is returned as an empty `LineMark`.
        """
        paths = {
            int(attempt_id): f"{attempt_id}/mark.json"
            for attempt_id in self._runs.numbered()
        }
        paths[LATEST] = next(filter(self._runs.has, reversed(paths.values())), None)

        def read_watermark(path: str | None) -> LineMark:
            exists = path and self._runs.has(path)
            return (
                LineMark.from_json(self._runs.read_text(path)) if exists else LineMark()
            )

        return {
            attempt: read_watermark(paths.get(attempt))
            for attempt in {*self._checks, LATEST}
        }

    def finish_attempt(self, attempt_id: str, report: str) -> None:
        """Write the run report to the attempt's directory."""
        self._runs.write_text(f"{attempt_id}/report.json", report)

    def write_section(self, batch: str, name: str, df: DataFrame) -> None:
        """Write one section of a batch. Readers don't see it until the batch is committed."""
        batch_df = df.withColumn("batch", lit(batch))
        batch_df.write.parquet(self._runs.child(f"{batch}/{name}"))
        self._schemas[name] = batch_df.schema

    def write_pages(self, batch: str, pages_df: DataFrame) -> None:
        """Write one JSON file per campaign in a batch, leaving other campaigns' files unchanged."""
        writer = pages_df.select("*", *named_columns(page=PAGE_NAME)).write.partitionBy(
            "page"
        )
        writer.json(self._runs.child(f"{batch}/{PAGES}"), ignoreNullFields=False)

    def commit(self, manifest_df: DataFrame) -> None:
        """Replace the manifest of stored campaigns and reload it."""
        self._manifest.replace(manifest_df)
        self._open()

    def is_empty(self) -> bool:
        """Return True if the store has no campaigns."""
        return not self._batches

    def section(self, name: str) -> DataFrame:
        """Read a section's current rows for all stored campaigns that have it."""
        batches = [
            batch for batch, sections in self._batches.items() if name in sections
        ]
        if not batches:
            raise LookupError(
                f"No campaign is stored in {self.path} with the section {name}."
            )
        df = self.written_in(batches, name)
        return df.join(self.campaigns, ["campaign_id", "batch"], "left_semi").drop(
            "batch"
        )

    def written_in(self, batches: list[str], name: str) -> DataFrame:
        """Read a section from the given batches, current or not, including the `batch` column."""
        reader = self._spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(
            *(self._runs.child(f"{batch}/{name}") for batch in batches)
        )

    def pages(self) -> DataFrame:
        """Return the manifest with each campaign's store-relative `page_file` and its `json`."""
        page_dirs = [self._runs.child(f"{batch}/{PAGES}") for batch in self._batches]
        path_exprs = {
            name: f"regexp_extract(_metadata.file_path, '{PAGE_FILE_PATTERN}', {group})"
            for group, name in enumerate(["page_file", "batch", "page"])
        }
        pages_df = self._spark.read.text(page_dirs, recursiveFileLookup=True)
        return (
            self.campaigns.select("*", *named_columns(page=PAGE_NAME))
            .join(
                pages_df.select(*named_columns(json="value", **path_exprs)),
                ["batch", "page"],
            )
            .drop("page")
        )

    def publish_table(self, name: str, df: DataFrame) -> None:
        """Replace a program-wide table."""
        StoredTable.publish(df, f"{self.path}/tables/{name}")

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a program-wide table."""
        return StoredTable.latest(self._spark, f"{self.path}/tables/{name}")

    def superseded(self) -> list[str]:
        """List paths of older attempts with no live rows or watermarks, for retention cleanup."""
        live_attempts = self._checks | {
            int(batch.partition("/")[0]) for batch in self._batches
        }
        older_attempts = self._runs.numbered()[:-1]
        return [
            self._runs.child(attempt_id)
            for attempt_id in older_attempts
            if int(attempt_id) not in live_attempts
        ]

    def _open(self) -> None:
        """Load a manifest snapshot into `campaigns` and `section_names` for consistent reads."""
        manifest_df = self._manifest.read()
        self.campaigns = manifest_df.withColumn(
            "checked_in", coalesce("checked_in", "attempt")
        )
        entries = (
            self.campaigns.select("batch", "sections", "checked_in")
            .distinct()
            .collect()
        )
        self._batches = dict(sorted((row.batch, row.sections) for row in entries))
        self._checks = {row.checked_in for row in entries}
        self.section_names = {name for row in entries for name in row.sections}
