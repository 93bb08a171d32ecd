"""Input fingerprints for detecting changes to each campaign's source data.

Arrival timestamps only detect new order lines. Orders, ledger entries and snapshots have no such
timestamp, lines can be corrected or deleted, and planners edit old rows of the campaign sheet.
Fingerprints cover all these cases by recording, per campaign and input, the count and checksum of
the rows that the full export reads.

Checksums are additive, so facts are pre-aggregated per product and day, or per order, before being
joined to campaigns. This avoids data skew from best-selling products and resellers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dayzero.basket.cross_sell import HABIT_DAYS
from dayzero.catalog.geography import campaign_warehouses
from dayzero.customers.retention import HORIZONS
from dayzero.customers.segments import LOOKBACK
from dayzero.functions.checksums import row_hash
from dayzero.functions.dates import PROMO_DAY, Span
from dayzero.functions.expressions import named_columns, total, totals
from dayzero.impact.base import promo_orders
from dayzero.impact.funding import LEDGER_KEY, promo_ledger_keys
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.narrowing import KeyFilter, bloom_filter_by_key
from dayzero.plans.staleness import PRODUCT_DAYS
from dayzero.sources.workspace import materialize_to_temp
from dayzero.study import Study, shared
from dayzero.supply.stock import STOCK_LEVEL_SPANS

ORDER_DAYS = Span.covering(LOOKBACK, Span(0, max(HORIZONS)), PRODUCT_DAYS, HABIT_DAYS)
STOCK_DAYS = Span.covering(*STOCK_LEVEL_SPANS.values())
INPUT_KEYS = ["campaign_id", "input"]
# A checksum is a sum of hashes modulo 2^63. Wide decimals are slow to add and shuffle, so each hash
# is split into three chunks whose sums fit in a long for trillions of rows.
HASH_CHUNK_BITS = 21
HASH_CHUNK_OFFSETS = {f"digit{n}": n * HASH_CHUNK_BITS for n in range(3)}
FINGERPRINT_SUMS = totals("input_rows", *HASH_CHUNK_OFFSETS)


@shared
def input_fingerprints(study: Study) -> DataFrame:
    """Compute `input_rows` and `checksum` for each campaign and non-empty `input`.

    - `products` and `warehouses`: the campaign's scope, as defined by the sheet and the versions.
    - `product_lines`: sales of its products from 120 days before to 60 days after the promo day.
    - `basket_lines`: all promo-day sales in its promo orders.
    - `promo_orders`: the headers of those orders, if they were created on the promo day.
    - `buyer_orders`: its buyers' orders from 120 days before to 60 days after.
    - `history_lines`: lines with a non-null category in their orders from the prior 60 days.
    - `ledger`: the entries that fund its promo sales.
    - `stock`: its products' snapshots in its warehouses, from the day before to the day after.

    Fingerprints ignore changes that affect no metric: row order, file layout, the fact store, arrival
    timestamps and re-ingested orders. Stock lots reflect only the current state and are excluded.
    """
    campaigns = study.campaigns
    warehouses = campaign_warehouses.of(study)
    orders = materialize_to_temp(
        promo_orders(study).select(*CAMPAIGN_KEYS, "order_id", "user_id", "order_hour")
    )
    order_filter = KeyFilter.of(orders, "order_id")
    sales_hashes = _sum_row_hashes(
        study.sales(PRODUCT_DAYS).transform(campaigns.narrow), "product_id", "day"
    )
    basket_hashes = _sum_row_hashes(
        order_filter.narrow(study.sales(PROMO_DAY), "order_id"), "order_id", "day"
    )
    ledger_hashes = _sum_row_hashes(
        order_filter.narrow(study.ledger_entries(PROMO_DAY), "order_id"), *LEDGER_KEY
    )
    stock_hashes = _sum_row_hashes(
        study.product_snapshots(STOCK_DAYS), "campaign_id", "warehouse_id"
    )
    inputs = {
        "products": _sum_row_hashes(campaigns.products, "campaign_id"),
        # The sheet, and therefore `warehouses`, may include campaigns outside the study.
        "warehouses": _sum_row_hashes(warehouses, "campaign_id").join(
            campaigns.calendar, "campaign_id"
        ),
        "product_lines": campaigns.match(sales_hashes, PRODUCT_DAYS),
        "basket_lines": basket_hashes.join(orders, "order_id").filter(
            PROMO_DAY.holds()
        ),
        "promo_orders": _sum_row_hashes(
            orders.filter("order_hour IS NOT NULL"), "campaign_id"
        ),
        **_buyer_inputs(study, orders),
        "ledger": ledger_hashes.join(promo_ledger_keys(study), LEDGER_KEY),
        "stock": stock_hashes.join(
            warehouses, ["campaign_id", "warehouse_id"], "left_semi"
        ),
    }
    input_dfs = (
        df.select("campaign_id", lit(name).alias("input"), *FINGERPRINT_SUMS)
        for name, df in inputs.items()
    )
    hash_sum = " + ".join(
        f"sum({chunk}) * {2**offset}BD" for chunk, offset in HASH_CHUNK_OFFSETS.items()
    )
    agg_exprs = totals("input_rows") | {
        "checksum": f"bigint(pmod({hash_sum}, {2**63}))"
    }
    return (
        union_by_name(*input_dfs).groupBy(INPUT_KEYS).agg(*named_columns(**agg_exprs))
    )


def find_changed_inputs(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return each campaign and `input` whose fingerprints differ, with `stored_rows` and `current_rows`.

    Equal counts mean that rows were corrected or replaced. A missing fingerprint counts as zero rows.
    """
    signed_df = union_by_name(
        stored.withColumn("sign", lit(-1)), current.withColumn("sign", lit(1))
    )
    return (
        signed_df.groupBy(INPUT_KEYS)
        .agg(
            *named_columns(
                stored_rows=total("input_rows", "sign < 0"),
                current_rows=total("input_rows", "sign > 0"),
                difference="sum(sign * checksum)",
            )
        )
        .filter("stored_rows != current_rows OR difference != 0")
        .drop("difference")
    )


def _buyer_inputs(study: Study, ordered: DataFrame) -> dict[str, DataFrame]:
    """Return hash sums of the buyers' orders and order lines, pre-aggregated per user and day."""
    buyers = ordered.select(*CAMPAIGN_KEYS, "user_id").distinct()
    orders = materialize_to_temp(study.orders_among(ordered, "user_id", ORDER_DAYS))
    lines = study.booked_lines(HABIT_DAYS).filter("category IS NOT NULL")
    line_hashes = (
        _sum_row_hashes(
            bloom_filter_by_key(lines, orders, "order_id"), "order_id", "day"
        )
        .join(orders, "order_id")
        .groupBy("user_id", "order_day", "day")
        .agg(*named_columns(**FINGERPRINT_SUMS))
    )
    order_hashes = _sum_row_hashes(orders, "user_id", "order_day")
    in_history_window = f"{HABIT_DAYS.holds()} AND {HABIT_DAYS.holds('order_day')}"
    return {
        "buyer_orders": order_hashes.join(buyers, "user_id").filter(
            ORDER_DAYS.holds("order_day")
        ),
        "history_lines": line_hashes.join(buyers, "user_id").filter(in_history_window),
    }


def _sum_row_hashes(rows: DataFrame, *keys: str) -> DataFrame:
    hash_columns = sorted(set(rows.columns) - {"synced_at"})
    chunk_sums = {
        chunk: f"sum(shiftright(hash, {offset}) & {2**HASH_CHUNK_BITS - 1})"
        for chunk, offset in HASH_CHUNK_OFFSETS.items()
    }
    hashed_df = rows.select(*keys, row_hash(hash_columns).alias("hash"))
    return hashed_df.groupBy(*keys).agg(
        *named_columns(input_rows="count(*)", **chunk_sums)
    )
