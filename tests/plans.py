"""Helpers for inspecting physical plans and job output files."""

import re
from pathlib import Path

from pyspark.sql import DataFrame

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_first_shuffles(plan: str, table: str) -> list[str]:
    """For each scan of `table`, return the plan fragment from the nearest shuffle down to the scan."""
    pattern = rf"Exchange hashpartitioning.*\n(?:(?!.*(?:Exchange|Scan)).*\n)*.*FileScan.*{table}"
    return re.findall(pattern, plan)


def find_first_scan(df: DataFrame, table: str) -> str:
    """Return the first FileScan line for `table` in the physical plan."""
    return next(
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and table in line
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def corrupt_files(directory: str | Path, pattern: str) -> None:
    """Overwrite the test data files matching `pattern` so that any job reading them fails."""
    files = list(Path(directory).rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"spoiled for the test")
