"""Corpus-wide deduplication of lines, paragraphs and passages.

Most units occur once, so all occurrences are written without a shuffle, only their hashes are
shuffled for counting, and only the duplicates are ranked. The counts also identify hot hashes.
Their occurrences are salted across many tasks and compared with a broadcast first occurrence, so
no single task receives every copy of a line, however frequent it is.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    expr,
    size,
    struct,
    when,
)

from dayzero.functions.expressions import Sql, named_columns
from dayzero.llm.arrays import rebatch_by_text_size
from dayzero.llm.inputs import TEXT, limit_arrow_batch_size
from dayzero.llm.units import PASSAGE, DedupUnits, remove_spans
from dayzero.operators.narrowing import KeyFilter, bloom_filter_by_key
from dayzero.operators.skew import find_hot_keys
from dayzero.sources.workspace import fresh_path, scratch, written

BLOCK_BYTES = 2 * 2**20
DOCUMENT_KEY = ("priority", "doc_id", "content")
SPAN_COLUMNS = ("start", "end", "kind")
OCCURRENCE_SCHEMA = "start INT, end INT, kind BYTE, high BIGINT, low BIGINT"
RANK_ORDER_BY = ", ".join(f"{name} NULLS LAST" for name in (*DOCUMENT_KEY, "start"))
# The same ordering as a single struct. Structs sort nulls first, hence the isnull fields.
RANK_KEY = "struct(isnull(priority) AS p, priority, isnull(doc_id) AS d, doc_id, content, start, low)"
OWNER_HASH = "xxhash64(doc_id, content)"
IS_OWNER = "doc_id <=> own_id AND content = own_content"
REMOVED_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>"


def remove_repeats(
    docs: DataFrame, units: DedupUnits = DedupUnits(), priority: Sql = "0"
) -> DataFrame:
    """Remove duplicate units and passages from `text`, keeping the first occurrence in the corpus.

    Occurrences are ranked by `priority`, an expression such as a crawl date, then by `doc_id`, both
    nulls last, then by offset, so duplicates within a text are removed too. The `removed` column,
    which replaces any existing one, lists the removed spans: `start` and exclusive `end` as
    character offsets in the original text, and `kind` as the broadest type of duplicate in the
    span: "text", then "passage", then the unit kind.

    Each input row yields one output row with its other columns preserved, so empty input gives
    empty output. Texts without duplicates, including null and empty ones, are neither changed nor
    shuffled. Rows with the same id, text and priority count as one document and get the same result.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    keyed_docs = docs.select(
        struct("*").alias("row"),
        *named_columns(doc_id="bigint(doc_id)", text=TEXT, priority=priority),
    ).select("*", *named_columns(content="xxhash64(text, priority)", owner=OWNER_HASH))
    spans_path = fresh_path(spark, "repeats")
    with scratch(spark, "units") as scratch_dir:
        spans = written(
            _collect_spans_by_document(
                _find_repeats(keyed_docs.drop("row"), units, scratch_dir)
            ),
            spans_path,
        )

    keyed_docs = keyed_docs.drop("text", "priority")
    doc_filter = KeyFilter.of(spans, "owner")
    # Avoid sending the text of the filter's few false positives to Python.
    deduplicated = arrow_udf(
        _make_span_remover(units),
        f"STRUCT<text: STRING, removed: {REMOVED_SPANS_SCHEMA}>",
    )(expr(f"IF(spans IS NULL, '', {TEXT})"), expr("coalesce(spans, array())"))
    text = when(size("cut.removed") > 0, col("cut.text")).otherwise(col("row.text"))
    changed = (
        doc_filter.narrow(keyed_docs, "owner")
        .join(spans.drop("owner"), expr(IS_OWNER), "left")
        .withColumn("text", col("row.text"))
        .select("row", deduplicated.alias("cut"))
        .select(
            col("row").withField("text", text).withField("removed", col("cut.removed"))
        )
    )
    unchanged = doc_filter.strangers(keyed_docs, "owner").select(
        col("row").withField("removed", array().cast(REMOVED_SPANS_SCHEMA))
    )
    return changed.union(unchanged).toDF("row").select("row.*")


def _find_repeats(texts: DataFrame, units: DedupUnits, scratch_dir: str) -> DataFrame:
    """Return all but the first occurrence of each unit and passage.

    A span that differs from another around the same anchor is unresolved: only some of its passages
    may be duplicates. Only texts with such spans are searched in a second pass.
    """
    occurrences = written(
        _find_occurrences_by_block(texts, lambda block: units.find(block["text"])),
        f"{scratch_dir}/units",
    )
    duplicate_hashes = written(
        occurrences.groupBy("high").count().filter("count > 1"), f"{scratch_dir}/common"
    )
    hot_keys = find_hot_keys(duplicate_hashes, col("high"), rows="count")
    is_anchor_span = f"kind = {PASSAGE}"
    flagged = _flag_duplicates(
        bloom_filter_by_key(occurrences, duplicate_hashes, "high"),
        hot_keys,
        is_anchor_span,
        f"{scratch_dir}/judged",
    )
    if units.passage_words:
        unresolved = flagged.filter(f"is_mixed AND NOT is_later AND {is_anchor_span}")
        unresolved = written(
            _collect_spans_by_document(unresolved), f"{scratch_dir}/undecided"
        )
        candidate_docs = bloom_filter_by_key(texts, unresolved, "owner").drop("owner")
        passages = _find_occurrences_by_block(
            candidate_docs.join(unresolved, expr(IS_OWNER)),
            partial(_extract_passages, units),
        )
        passages = written(passages, f"{scratch_dir}/passages")
        hot_keys = find_hot_keys(passages, col("high"))
        flagged = flagged.union(
            _flag_duplicates(
                passages, hot_keys, "false", f"{scratch_dir}/judged-passages"
            )
        )
    return flagged.filter("is_later")


def _flag_duplicates(
    occurrences: DataFrame, hot_keys: DataFrame, is_anchor_span: Sql, path: str
) -> DataFrame:
    """Return confirmed duplicates (`is_later`) and the occurrences flagged `is_mixed`.

    The first occurrence of each hot digest is aggregated across salt buckets and broadcast. A hot
    anchor may have any number of distinct spans, so only its first is broadcast and the others stay
    unresolved.
    """
    ranked = written(rank_with_salting(occurrences, hot_keys), path)
    ranked = ranked.select("*", *named_columns(rest=f"IF({is_anchor_span}, 0, low)"))
    first_occurrences = (
        ranked.filter("_salts IS NOT NULL AND NOT is_later")
        .groupBy("high", "rest")
        .agg(*named_columns(first=f"min({RANK_KEY})"))
    )
    is_duplicate = (
        f"is_later OR coalesce(low = first.low AND {RANK_KEY} > first, false)"
    )
    return ranked.join(broadcast(first_occurrences), ["high", "rest"], "left").select(
        *DOCUMENT_KEY, *SPAN_COLUMNS, "is_mixed", *named_columns(is_later=is_duplicate)
    )


def rank_with_salting(occurrences: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the hashes in `hot_keys` and flag duplicates within each salt bucket as `is_later`.

    `is_mixed` is set if occurrences with the same `high` differ, or might differ in another bucket.
    """
    salt = "pmod(xxhash64(doc_id, content, start, spark_partition_id()), coalesce(_salts, 1))"
    partition_by = "PARTITION BY high, salt"
    flag_columns = named_columns(
        is_later=f"rank() OVER ({partition_by}, low ORDER BY {RANK_ORDER_BY}) > 1",
        is_mixed=f"_salts IS NOT NULL OR min(low) OVER ({partition_by}) != max(low) OVER ({partition_by})",
    )
    return (
        occurrences.join(
            broadcast(hot_keys.withColumnRenamed("_key", "high")), "high", "left"
        )
        .select("*", *named_columns(salt=salt))
        .repartition("high", "salt")
        .select("*", *flag_columns)
        .filter("is_later OR is_mixed")
        .drop("salt")
    )


def _collect_spans_by_document(occurrences: DataFrame) -> DataFrame:
    key_columns = named_columns(
        own_id="doc_id", own_content="content", owner=OWNER_HASH
    )
    return occurrences.groupBy(*key_columns).agg(
        collect_set(struct(*SPAN_COLUMNS)).alias("spans")
    )


def _find_occurrences_by_block(
    texts: DataFrame, find_fn: Callable[[pa.RecordBatch], dict]
) -> DataFrame:
    """Apply `find_fn` to each block of texts and return the occurrences with their document keys."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            occurrences = find_fn(block)
            row_indices = occurrences.pop("row")
            yield pa.record_batch(
                {name: block[name].take(row_indices) for name in DOCUMENT_KEY}
                | occurrences
            )

    schema = f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, {OCCURRENCE_SCHEMA}"
    return texts.mapInArrow(find_occurrences, schema)


def _extract_passages(
    units: DedupUnits, documents: pa.RecordBatch
) -> dict[str, np.ndarray]:
    spans = documents["spans"].flatten()
    row_indices = pc.list_parent_indices(documents["spans"])
    bounds = (spans.field(name).to_numpy() for name in ("start", "end"))
    return units.passages(documents["text"], row_indices.to_numpy(), *bounds)


def _make_span_remover(units: DedupUnits) -> Callable[[pa.Array, pa.Array], pa.Array]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})

    def remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for text, text_spans in zip(texts, spans):
            fields = (
                field.to_numpy().tolist() for field in text_spans.values.flatten()
            )
            cleaned_text, removed = remove_spans(text.as_py(), zip(*fields))
            results.append(
                (
                    cleaned_text,
                    [(*bounds, units.kinds[kind]) for *bounds, kind in removed],
                )
            )
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
        )

    return remove_spans_from_texts
