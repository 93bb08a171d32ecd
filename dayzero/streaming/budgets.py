"""Budget alerts computed from the funding ledger stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayzero.catalog.campaigns import campaign_catalog
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import PROMO_DAY, SECONDS_PER_DAY, is_in_days
from dayzero.functions.expressions import Sql, named_columns, value_if, total
from dayzero.impact.base import promo_sales
from dayzero.impact.funding import LEDGER_KEY, promo_ledger_keys
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.skew import salted_join
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, pinned, run_scope
from dayzero.stores.days import DayStore, DayTable, compute_day_digests
from dayzero.streaming.runner import (
    CATCH_UP,
    Pace,
    collect_promo_dates,
    run_stream,
    upsert_days,
)
from dayzero.study import Study

BUDGET_KEYS = ["campaign_id", "funder"]
ENTRY_KEYS = ["day", "entry_id"]
LEDGER_KEYS_TABLE = DayTable(
    "ledger_keys",
    "campaign_id STRING, order_id BIGINT, reference_id BIGINT, day DATE",
    day="day",
    key="order_id",
)
SPEND_KEYS = ["promo_date", *BUDGET_KEYS, "discount_at", "batch"]
SPEND_SCHEMA = """
    promo_date DATE, campaign_id STRING, funder STRING, discount_at TIMESTAMP_LTZ, batch BIGINT,
    discount_value DECIMAL(28, 4)
"""
BURN_SCHEMA = """
    campaign_id STRING, promo_date DATE, funder STRING, budget BIGINT, spend DOUBLE,
    burn_pct DOUBLE, exhausted_second INT
"""


def stream_budget_burn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each campaign's GROWTH and MAKER spend, and the second each budget was exhausted.

    `exhausted_second` is measured from midnight UTC on the promo day. It uses event time, not
    processing time: a late entry can change it, but a reversal booked after that second does not.

    Spend per campaign, funder and timestamp is also keyed by batch ID, so replays are idempotent.
    The order lines and the campaign sheet are read as of job start. If they have changed for a
    promo day since the previous start, that day's stored entries are rejoined, which picks up any
    that arrived before their order line. Other days' partitions are not read.
    """
    study = pace.study(spark, data_dir, settings, "funding_ledger").with_planned
    output_dir = output_dir or fresh_path(spark, "burn")
    funded_entries = (
        study.ledger_entries(PROMO_DAY).filter("funder IS NOT NULL").drop("list_allies")
    )
    with run_scope():
        budget_tables = _BudgetTables(
            study, output_dir, funded_entries.selectExpr("*", "0L AS batch").schema
        )
        budget_tables.take_in_changed_days()
        run_stream(funded_entries, budget_tables.take_in_batch, output_dir, pace)
    return budget_tables.burn.read().filter(study.has_taken_place).drop("promo_date")


class _BudgetTables:
    """Maintains the ledger keys, entries and spend by promo day, and the budget burn output."""

    def __init__(self, study: Study, output_dir: str, entry: StructType):
        spark = study.spark
        self._study = study
        self._budgets = pinned(
            campaign_catalog.of(study).selectExpr(
                *CAMPAIGN_KEYS,
                "stack(2, 'GROWTH', budget_growth, 'MAKER', budget_maker) AS (funder, budget)",
            )
        )
        self._keys = DayStore(spark, f"{output_dir}/keys")
        self._entries = StoredTable(
            spark, f"{output_dir}/entries", entry, ENTRY_KEYS, partition="day"
        )
        self._spend = StoredTable(
            spark,
            f"{output_dir}/spend",
            SPEND_SCHEMA,
            SPEND_KEYS,
            partition="promo_date",
        )
        self.burn = StoredTable(
            spark, f"{output_dir}/current", BURN_SCHEMA, BUDGET_KEYS
        )

    def take_in_changed_days(self) -> None:
        """Reprocess promo days whose sales or sheet rows no longer match the stored checksum.

        Checksums are written last, with the keys, so a partial failure is retried on the next start.
        """
        sales = promo_sales(self._study).select(*CAMPAIGN_KEYS, *LEDGER_KEY)
        changed_days = self._keys.changed(
            LEDGER_KEYS_TABLE,
            compute_day_digests(union_by_name(sales, self._budgets), "promo_date"),
        )
        if not changed_days and self.burn.exists():
            return
        is_changed_day = is_in_days("promo_date", changed_days)
        ledger_keys = promo_ledger_keys(self._study).filter(
            is_in_days("day", changed_days)
        )
        recomputed = self._budgets.filter(is_changed_day)
        if self._entries.exists():
            ledger_keys = pinned(ledger_keys)
            spend = pinned(
                _aggregate_spend_by_timestamp(
                    self._entries.read().filter(is_in_days("day", changed_days)),
                    ledger_keys,
                )
            )
            self._correct_spend(spend, is_changed_day)
            recomputed = recomputed.join(
                _compute_budget_burn(spend, self._budgets),
                self._budgets.columns,
                "left",
            )
        unchanged = self.burn.read().filter(f"NOT ({is_changed_day})")
        self.burn.replace(
            union_by_name(unchanged, recomputed).fillna(0, ["spend", "burn_pct"])
        )
        self._keys.replace({LEDGER_KEYS_TABLE: (ledger_keys, changed_days)})

    def take_in_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of entries and recompute budget burn for the affected promo days."""
        new_entries = batch_df.selectExpr("*", f"{batch_id}L AS batch")
        self._entries.upsert(new_entries.hint("rebalance", "day"))
        batch_spend = pinned(
            _aggregate_spend_by_timestamp(
                new_entries,
                self._keys.read(
                    LEDGER_KEYS_TABLE, collect_promo_dates(batch_df, "day")
                ),
            )
        )
        self.burn.upsert(
            _compute_budget_burn(upsert_days(self._spend, batch_spend), self._budgets)
        )

    def _correct_spend(self, spend: DataFrame, is_changed_day: Sql) -> None:
        """Sync the changed days' stored spend with `spend`, writing only the rows that differ."""
        stored_spend = (
            self._spend.read()
            .filter(is_changed_day)
            .withColumnRenamed("discount_value", "old")
        )
        changes = pinned(
            spend.join(stored_spend, SPEND_KEYS, "full").filter(
                "NOT discount_value <=> old"
            )
        )
        if not changes.isEmpty():
            self._spend.upsert(changes, withdraw="discount_value IS NULL")


def _aggregate_spend_by_timestamp(
    entries: DataFrame, ledger_keys: DataFrame
) -> DataFrame:
    """Join entries to their campaigns and sum spend per campaign, funder, timestamp and batch."""
    campaign_entries = salted_join(entries, ledger_keys, LEDGER_KEY).withColumnRenamed(
        "day", "promo_date"
    )
    return campaign_entries.groupBy(*SPEND_KEYS).agg(
        *named_columns(discount_value=total("discount_value"))
    )


def _compute_budget_burn(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute total spend and the first second in which the running total reached the budget.

    The running total is computed within each second and then across the day's seconds, so no task
    has to sort all entries of a large campaign.
    """
    second_of_day = f"int(pmod(unix_seconds(discount_at), {SECONDS_PER_DAY}))"
    within_second_window = (
        "OVER (PARTITION BY campaign_id, funder, second ORDER BY discount_at)"
    )
    across_seconds_window = "OVER (PARTITION BY campaign_id, funder ORDER BY second)"
    return (
        spend.groupBy(*BUDGET_KEYS, "discount_at")
        .agg(*named_columns(spend=total("discount_value"), second=second_of_day))
        .select("*", *named_columns(running=f"sum(spend) {within_second_window}"))
        .groupBy(*BUDGET_KEYS, "second")
        .agg(*named_columns(spend="sum(spend)", rise="max(running)"))
        .select(
            "*",
            *named_columns(peak=f"sum(spend) {across_seconds_window} - spend + rise"),
        )
        .join(budgets, BUDGET_KEYS)
        .groupBy(budgets.columns)
        .agg(
            *named_columns(
                spend="sum(spend)",
                burn_pct=pct("sum(spend)", "budget"),
                exhausted_second=f"min({value_if('second', 'budget > 0 AND peak >= budget')})",
            )
        )
    )
