"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used internally by the operators that may collide with a caller's columns.
CONFLICTING_COLUMNS = """
    block bucket content copies cut digest fingerprint hash ids key length n_tokens node priority
    rank rank_no rate rest root row score size source_key spans start _key _salt a.b
""".split()

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 \u3000\u200b\ufeff\x00",
    *"aZ7²٣.,!'<|>=_▁éßİΣ中한\u095a\u1112\u1161😀\ufffd\u0338\u0301",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "the",
        "</s>",
        "<|endoftext|>",
        "<|startoftext|>",
        "\U0001e4d0",
    ],
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def make_prose(num_words: int, seed: int = 0) -> str:
    """Generate a single line of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Generate (id, text) rows with nulls, duplicates, ties, blanks, unusual Unicode and long text."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "a\n\nb\n",
        "x" * 5_000,
        make_prose(40_000),
        make_prose(30),
        make_prose(30),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(60)
    ]
    return [
        *enumerate(texts),
        (7, make_prose(30)),
        (7, "same id"),
        (None, "no id"),
        (-(2**63), "least"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any extra columns and `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(
        rows, f"doc_id BIGINT, text STRING{extra_schema and ', '}{extra_schema}"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` that the DataFrame does not already have."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str | Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan contains a Python stage."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
