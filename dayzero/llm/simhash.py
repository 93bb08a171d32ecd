"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, to_json

from dayzero.functions.expressions import named_columns
from dayzero.llm.groups import with_component_id
from dayzero.llm.hamming import BITS, find_hamming_links
from dayzero.llm.inputs import TEXT, select_texts
from dayzero.operators.ranking import top_per_group
from dayzero.operators.skew import salted_join
from dayzero.sources.workspace import fresh_path, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_TALLY = 2**16 - 1
# Distinguishes documents with duplicate or null ids.
CONTENT_HASH = f"xxhash64(bigint(doc_id), {TEXT})"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lower-cased. Repeated shingles count each time.
    A text shorter than `shingle_words` is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_TALLY), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0, bitorder="little").view("<i8")[0])


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search.

    Null and empty texts have fingerprint 0 and are linked like any other. Returns one row per
    input row, including duplicate and null ids, so empty input produces no rows. Other columns are
    ignored.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).drop("content")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each `simhash_groups` group, with all its columns.

    Rows with the same id and text are deduplicated, keeping the first when ordered by their other
    columns serialised as JSON. Distinct texts that share their group's smallest id are all kept.
    Empty input produces no rows.
    """
    id_cols = named_columns(id="coalesce(bigint(doc_id), 0)")
    canonical_docs = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), *id_cols, *named_columns(content=CONTENT_HASH)
    )
    keyed_docs = keyed_docs.withColumn("rest", to_json(col("row").dropFields("text")))
    return (
        top_per_group(keyed_docs, "id, content", "rest, xxhash64(row.text)", 1)
        .join(
            canonical_docs.select(*id_cols, "content"), ["id", "content"], "left_semi"
        )
        .select("row.*")
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    work_dir = fresh_path(docs.sparkSession, "simhash")
    doc_fingerprints = written(
        select_texts(docs).select(
            "doc_id",
            fingerprint_udf("text").alias("fingerprint"),
            *named_columns(content=CONTENT_HASH),
        ),
        f"{work_dir}/documents",
    )
    distinct_fingerprints = written(
        doc_fingerprints.groupBy("fingerprint").agg(
            *named_columns(first_id="min(doc_id)")
        ),
        f"{work_dir}/distinct",
    )
    components = with_component_id(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"),
        find_hamming_links(distinct_fingerprints, max_distance),
    ).select(*named_columns(fingerprint="node"), "component_id")
    return salted_join(doc_fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "content"
    )
