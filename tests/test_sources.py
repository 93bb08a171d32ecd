"""Tests for input tables, versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from dayzero import Study, Tables
from dayzero.impact.kpis import impact_core
from dayzero.sources import stored_table
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import (
    fresh_path,
    scratch,
    ensure_checkpoint_dir,
    written,
)
from tests.compare import rows_by_key
from tests.tables import CAMPAIGN, line, sku_row

SCHEMA = "k INT, v STRING"


@pytest.fixture
def table(spark, out) -> StoredTable:
    return StoredTable(spark, out, SCHEMA, key=["k"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def content(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().columns == ["k", "v"]
    assert content(table) == []


def test_upsert_updates_inserts_and_deletes_rows(table, rows):
    table.upsert(rows((1, "a"), (2, "b"), (9, "gone")), withdraw="v = 'gone'")
    for _ in range(2):
        table.upsert(rows((1, "gone"), (2, None), (3, "c")), withdraw="v = 'gone'")
    assert content(table) == [(2, None), (3, "c")]
    table.upsert(rows((1, "back")))
    assert content(table) == [(1, "back"), (2, None), (3, "c")]


def test_reading_latest_version_requires_only_path_and_key(spark, table, rows, out):
    with pytest.raises(LookupError):
        StoredTable.latest(spark, out)
    table.upsert(rows((1, "a")))
    table.upsert(rows((1, "b")))
    assert StoredTable.latest(spark, out, key=["k"]).collect() == [(1, "b")]
    with pytest.raises(ValueError, match="key"):
        StoredTable.latest(spark, out)


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(rows((2, "new")))
    assert content(table) == [(2, "new")]
    assert snapshot_df.first().v == "old"


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, "b")).withColumn("v", raise_error("lost").cast("string"))
        )
    assert content(table) == [(1, "a")]


def test_uncommitted_version_files_are_ignored(table, rows, out):
    table.replace(rows((1, "a")))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows((1, "half")).write.options(**no_success_marker).parquet(f"{out}/00000002-full")
    table.upsert(rows((2, "b")))
    assert content(table) == [(1, "a"), (2, "b")]


def test_change_sets_are_compacted_into_full_version(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    for k in range(4):
        table.upsert(rows((k, "x"), (9, str(k))))
    assert content(table) == [(0, "x"), (1, "x"), (2, "x"), (3, "x"), (9, "3")]
    assert len(table.superseded()) == 3


def test_small_change_sets_are_compacted_without_rewriting_large_table(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table.replace(spark.range(5_000).selectExpr("id AS k", "md5(string(id)) AS v"))
    for k in range(5):
        table.upsert(rows((k, None), (9, str(k))), withdraw="v IS NULL")
    current = dict(content(table))
    assert (min(current), len(current), current[9]) == (5, 4_995, "4")
    assert table.superseded() and not any(
        path.endswith("full") for path in table.superseded()
    )


def test_upsert_without_key_raises(spark, out, rows):
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, out, SCHEMA).upsert(rows((1, "a")))


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    assert fresh_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    with scratch(spark, "x") as temp_dir:
        assert written(spark.range(3), temp_dir).count() == 3
    assert not Path(temp_dir).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_can_be_overridden_with_dataframes(spark, given):
    tables = Tables(
        spark, given(campaign_skus=[sku_row()], order_lines=[line(), line(gmv=5)])
    )
    study = Study(
        tables.replacing(order_lines=tables["order_lines"].filter("gmv < 10"))
    )
    assert rows_by_key(impact_core.of(study), "campaign_id")[CAMPAIGN]["gmv"] == 5


def test_unknown_and_missing_tables_raise(spark):
    with pytest.raises(ValueError, match="orderlines"):
        Tables(spark, orderlines=spark.range(1))
    with pytest.raises(ValueError, match="app_orders"):
        Tables(spark)["app_orders"]
