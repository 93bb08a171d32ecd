"""Tests that a run cleans up its temporary files and leaves only its output."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from dayzero import cli
from dayzero.concurrency import map_concurrently
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import (
    register_cleanup,
    fresh_path,
    pinned,
    run_scope,
    written,
)
from dayzero.streaming.runner import Pace
from dayzero.streaming.sales import stream_promo_day_hourly
from tests.plans import get_file_mtimes
from tests.tables import entry, line, order, sku_row


@pytest.fixture
def shared(spark) -> str:
    return spark.conf.get("spark.checkpoint.dir")


def test_scope_removes_only_its_own_tables_and_checkpoints(spark, shared):
    unscoped_df = pinned(spark.range(2))
    mtimes_before = get_file_mtimes(shared)
    with run_scope():
        outer_df = pinned(spark.range(3))
        with run_scope():
            written(outer_df, fresh_path(spark, "inner"))
            map_concurrently(spark, pinned, [outer_df, unscoped_df])
            inner_mtimes = get_file_mtimes(shared)
        assert (
            mtimes_before.keys() < get_file_mtimes(shared).keys() < inner_mtimes.keys()
        )
        assert outer_df.count() == 3
    assert get_file_mtimes(shared) == mtimes_before
    assert unscoped_df.count() == 2


def test_cleanup_completes_when_run_and_cleanup_callback_fail(spark, shared, caplog):
    mtimes_before = get_file_mtimes(shared)
    with pytest.raises(ZeroDivisionError), run_scope():
        pinned(spark.range(3))
        register_cleanup(Path(shared, "never made").read_text)
        raise ZeroDivisionError
    assert get_file_mtimes(shared) == mtimes_before and "left behind" in caplog.text


def test_scope_preserves_tables_from_other_threads(spark):
    with run_scope(), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(pinned, spark.range(4)).result()
    assert other_thread_df.count() == 4


@pytest.mark.parametrize(
    "command",
    [
        "run cross_basket",
        "run campaign_overlap_groups",
        "run stream_budget_burn",
        "export --thaw",
    ],
)
def test_cli_command_leaves_only_its_output(spark, given, shared, out, command):
    data = given(
        campaign_skus=[sku_row(), sku_row(on=3)],
        order_lines=[line(1)],
        app_orders=[order(1, 7)],
    )
    given(funding_ledger=[entry(1, 5)])
    mtimes_before = get_file_mtimes(shared)
    assert (
        cli.main(
            [*command.split(), "--data", data, "--out", out, "--as-of", "2026-06-30"]
        )
        == 0
    )
    assert get_file_mtimes(shared) == mtimes_before
    output_table = (
        "tables/campaign_catalog" if "export" in command else command.split()[1]
    )
    assert StoredTable.latest(spark, f"{out}/{output_table}").count() >= 2


def test_stream_cleans_up_temp_tables_of_each_batch(spark, given, shared, out):
    data = given(campaign_skus=[sku_row()])
    for order_id in (1, 2):
        given(order_lines=[line(order_id)], app_orders=[order(order_id, 7)])
    dirs_before = {file.parent for file in get_file_mtimes(shared)}
    stream_promo_day_hourly(spark, data, out, pace=Pace(bytes_per_batch=1))
    # Only the campaign list remains, because the caller's scope owns it.
    assert len({file.parent for file in get_file_mtimes(shared)} - dirs_before) == 1


def test_unscoped_files_are_removed_at_process_exit(tmp_path):
    script = f"""
from dayzero.session import build_session
from dayzero.sources.workspace import fresh_path, pinned, written

spark = build_session(1, {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print(written(pinned(spark.range(5)), fresh_path(spark, "rows")).count())
spark.stop()
"""
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    result = subprocess.run(
        [sys.executable, "-c", script], env=environment, capture_output=True
    )
    assert (
        result.returncode,
        result.stdout.split()[-1:],
        get_file_mtimes(tmp_path),
    ) == (0, [b"5"], {})
