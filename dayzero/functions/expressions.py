"""Helpers for building columns from SQL expressions.

Expressions are plain SQL strings, so they read like the definitions that analysts use and can be
nested freely. `named_columns` converts them to columns. Strings from settings or callers are never
interpolated into an expression; they are passed with `lit`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

Sql = str


def named_columns(**exprs: Sql) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` and `agg`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def value_if(value: Sql, where: Sql | None) -> Sql:
    """Return the value for rows that match the optional condition, and null otherwise."""
    return value if where is None else f"IF({where}, {value}, NULL)"


def total(value: Sql, where: Sql | None = None) -> Sql:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value_if(value, where)}), 0)"


def totals(*columns: str) -> dict[str, Sql]:
    """Map each column name to its `total` expression."""
    return {column: total(column) for column in columns}


def money_total(amount: Sql) -> Sql:
    """Sum monetary amounts as exact decimals, whether the input is a decimal or a double."""
    return total(f"CAST({amount} AS DECIMAL(38,4))")


def mean(value: Sql, where: Sql | None = None) -> Sql:
    """Average the non-null values, returning 0 if there are none."""
    return f"coalesce(avg({value_if(value, where)}), 0)"


def distinct_count(value: Sql, where: Sql | None = None) -> Sql:
    """Count the distinct non-null values."""
    return f"count(DISTINCT {value_if(value, where)})"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use on final output so amounts stay exact until then."""
    return df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
