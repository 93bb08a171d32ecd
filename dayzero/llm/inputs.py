"""Shared helpers for reading corpus tables, locating tokenizer files and normalizing input rows."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.expressions import named_columns

# Null text becomes an empty string, and invalid UTF-8 bytes become U+FFFD.
TEXT = "make_valid_utf8(coalesce(string(text), ''))"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid conflicts with other columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap, and text data fills the 64 MB
    default. `build_session` sets the limit, so this only affects sessions created elsewhere.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
