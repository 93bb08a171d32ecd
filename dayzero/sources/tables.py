"""Access to the input tables, backed by a Parquet data directory or supplied DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dayzero.operators.joins import union_by_name
from dayzero.sources.folders import Folder
from dayzero.sources.schemas import SCHEMAS
from dayzero.sources.sheet_csv import read_sheet_csv


class Tables:
    """Lazily loaded input tables, keyed by name.

    Each table is the DataFrame passed under its name, falling back to `<data_dir>/<name>.parquet`,
    which may be a single file or a (partitioned) directory. If `data_dir` contains the planners'
    `campaign_skus.csv`, it takes precedence over the Parquet campaign sheet.

    Attributes:
        rejected_sheet_lines: Rejected line counts by reason, set when a CSV sheet is loaded.
        line_parts: The underlying tables, if the order lines are split across more than one.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame
    ):
        unknown_tables = sorted(frames.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"Unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._data_dir = data_dir
        self._frames = frames
        self.rejected_sheet_lines: dict[str, int] = {}
        self.line_parts: Sequence[DataFrame] = ()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        tables = Tables(self.spark, self._data_dir, **(self._frames | overrides))
        tables.line_parts = () if "order_lines" in overrides else self.line_parts
        return tables

    def with_line_parts(self, parts: Sequence[DataFrame]) -> "Tables":
        """Return a copy whose order lines are the union of `parts`.

        Each (order, day) pair must appear in only one part.
        """
        tables = self.replacing(order_lines=union_by_name(*parts))
        tables.line_parts = parts if len(parts) > 1 else ()
        return tables

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self._path(name)
        if Folder(self.spark, path).is_file():
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            self.spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
        )

    def _open(self, name: str) -> DataFrame:
        if (
            name == "campaign_skus"
            and Folder(self.spark, self._path(name, "csv")).is_file()
        ):
            sheet, self.rejected_sheet_lines = read_sheet_csv(
                self.spark, self._path(name, "csv")
            )
            return sheet
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str, suffix: str = "parquet") -> str:
        if self._data_dir is None:
            raise ValueError(
                f"Table {name} was not given and there is no data folder to read."
            )
        return f"{str(self._data_dir).rstrip('/')}/{name}.{suffix}"
