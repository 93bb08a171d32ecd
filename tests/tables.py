"""Factories for small test input tables. Each row starts from neutral defaults."""

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayzero.sources.schemas import SCHEMAS

PROMO_DAY = date(2026, 3, 10)
CAMPAIGN = f"Cola_{PROMO_DAY}"
_row_counter = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after the default promo day."""
    return PROMO_DAY + timedelta(days=offset)


def timestamp_at(offset: int, hour: int = 12, **time_kwargs: int) -> datetime:
    """Return a timezone-naive timestamp on `day(offset)`."""
    return datetime.combine(day(offset), time(hour, **time_kwargs))


def sku_row(
    product_id: int | None = 1, name: str | None = "Cola", on: int = 0, **cells
) -> dict:
    """Build a campaign sheet row with an auto-incrementing line number."""
    row = {
        "line_no": next(_row_counter),
        "product_id": product_id,
        "campaign_name": name,
    }
    return row | {"promo_date": day(on)} | cells


def line(
    order_id: int | None = None, on: int = 0, product_id: int | None = 1, **cells
) -> dict:
    """Build an order line for one unit with a GMV of 10, generating a unique order ID if omitted."""
    row = {"order_id": order_id or 10**9 + next(_row_counter), "product_id": product_id}
    defaults = {
        "country": "MX",
        "count_to_gmv": True,
        "gmv": 10,
        "units": 1,
        "warehouse_id": 1,
    }
    return (
        row | defaults | {"created_date": day(on), "reference_id": product_id} | cells
    )


def order(order_id: int | None, user_id: int | None, on: int = 0, **cells) -> dict:
    """Build an order placed at noon in the default channel."""
    row = {"order_id": order_id or 10**9 + next(_row_counter), "user_id": user_id}
    return (
        row
        | {"country": "MX", "created_at": timestamp_at(on), "store_type": "express"}
        | cells
    )


def entry(
    order_id: int, value: int | str | None, booked_at: datetime | None = None, **cells
) -> dict:
    """Build a ledger entry for a maker-funded discount on product 1."""
    row = {"entry_id": next(_row_counter), "order_id": order_id, "reference_id": 1}
    discount_at = (booked_at or timestamp_at(0)).replace(tzinfo=timezone.utc)
    return (
        row
        | {"discount_value": value, "list_allies": "Maker", "discount_at": discount_at}
        | cells
    )


def stock_snapshot_row(
    on: int, units: int | None, warehouse_id: int = 1, product_id: int = 1
) -> dict:
    """Build a stock snapshot row for one storage location."""
    row = {"warehouse_id": warehouse_id, "product_id": product_id, "units": units}
    return row | {"country": "MX", "snapshot_date": day(on)}


def warehouse_version_row(
    warehouse_id: int = 1, city: str | None = "Alba", synced: int | None = 0, **cells
) -> dict:
    """Build a version row for an active warehouse."""
    row = {
        "warehouse_id": warehouse_id,
        "warehouse_name": "Depot",
        "city": city,
        "country": "MX",
    }
    return (
        row
        | {
            "is_cedi": False,
            "synced_at": None if synced is None else timestamp_at(synced),
        }
        | cells
    )


def upload(text: str | None, line_id: int | None = None, line_no: int = 2) -> dict:
    """Build a row for one line of an uploaded file."""
    row = {"line_id": line_id or next(_row_counter), "file_name": "plan.csv"}
    return row | {"line_no": line_no, "line_text": text}


def deliver(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. Any other missing tables are created empty."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename, so a running stream never sees a partial file.
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])), table_dir / "_incoming"
            )
            (table_dir / "_incoming").rename(
                table_dir / f"{next(_row_counter):09d}.parquet"
            )
    return str(data_dir)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in decimal_columns
            if row.get(column) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)
