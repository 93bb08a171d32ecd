"""Collect the rows of several tables into sorted arrays with a single shuffle.

Add a `sortable_struct` column to each table, union the tables, then group them and aggregate each
of these columns with `collect_sorted`.
"""

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from dayzero.functions.expressions import Sql


def sortable_struct(sort_key: Sql, fields: Iterable[Sql]) -> Sql:
    """Build a struct that pairs a row's fields with its sort key."""
    return f"struct(struct({sort_key}) AS place, struct({', '.join(fields)}) AS entry)"


def collect_sorted(column: str) -> Sql:
    """Aggregate a group's `sortable_struct` entries into a sorted array, empty if there are none."""
    return f"sort_array(collect_list({column})).entry"


def flatten_scalars(
    value: Sql, data_type: DataType, path: Sql = "''", depth: int = 0
) -> Sql:
    """Flatten a nested value into an array of scalars, each with its `path` as a JSON Pointer.

    Doubles go in `number_value` and all other types in `text_value`. A null leaves both null.
    """
    if isinstance(data_type, StructType):
        fields = (
            flatten_scalars(
                f"{value}.`{f.name}`", f.dataType, f"concat({path}, '/{f.name}')", depth
            )
            for f in data_type
        )
        return f"concat({', '.join(fields)})"
    if isinstance(data_type, ArrayType):
        item, index = f"item{depth}", f"index{depth}"
        inner = flatten_scalars(
            item, data_type.elementType, f"concat({path}, '/', {index})", depth + 1
        )
        return f"flatten(transform(coalesce({value}, array()), ({item}, {index}) -> {inner}))"
    number, text = (
        (value, "NULL") if isinstance(data_type, DoubleType) else ("NULL", value)
    )
    struct_fields = f"{path} AS path, double({number}) AS number_value, string({text}) AS text_value"
    return f"array(struct({struct_fields}))"
