"""Reports that run each operator on a full input table using the standard build's settings."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from dayzero.functions.expressions import named_columns, total
from dayzero.llm import mixing, recipe, token_files
from dayzero.llm.alignment import TokenAligner
from dayzero.llm.arrays import iter_lists, list_offsets, build_list_array
from dayzero.llm.chat import format_branches, parse_turns, extract_trained_texts
from dayzero.llm.collocations import top_collocations
from dayzero.llm.embedding_dedup import embedding_groups
from dayzero.llm.inputs import read_table, tokenizer_file
from dayzero.llm.neighbours import CrossPolytopeIndex
from dayzero.llm.repeats import remove_repeats
from dayzero.llm.reply_trees import turn_branches
from dayzero.llm.search import BitSlicedIndex
from dayzero.llm.sentence_pieces import SentencePieceModel
from dayzero.llm.simhash import simhash_groups
from dayzero.llm.token_counts import count_tokens
from dayzero.llm.token_links import TokenLinks
from dayzero.operators.joins import union_by_name
from dayzero.sources.workspace import fresh_path, written

QUERY_EVERY = 50
APPROXIMATE_QUERY_EVERY = 20


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel(spark, tokenizer_file(recipe.PIECE_MODEL, tokenizer_dir))
    derived = {"ids_sha256": _sha256_of_ids, "decoded": model.decode_lists}
    return model.encode(
        read_table(spark, data_dir, "documents"), derived=derived
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging those that exceed the context window."""
    tokenizer_path = tokenizer_file(recipe.COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > recipe.CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = recipe.quality_model(spark, data_dir).score(spark)
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            *named_columns(held_out=recipe.HOLDOUT_CONDITION),
            score.alias("score"),
        )
        .select("*", *named_columns(predicted="int(score >= 0.5)"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and sampled word counts, with its source's size and target.

    Returns one row per input row, including duplicate and null ids, so that the rows of a source
    sum to its size and to its share of the mix.
    """
    extra_cols = named_columns(
        row_id="monotonically_increasing_id()",
        size=f"coalesce({mixing.WORD_COUNT}, 0L)",
    )
    doc_sizes = written(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", *extra_cols
        ),
        fresh_path(spark, "document-sizes"),
    )
    plan = recipe.mix_plan(doc_sizes, "size")
    sampled_docs = mixing.mix(doc_sizes, plan).withColumn("taken", col("size"))
    sampled_totals = (
        union_by_name(doc_sizes, sampled_docs)
        .groupBy("row_id", "doc_id", "source", "size")
        .agg(*named_columns(taken=total("taken")))
        .select("*", *named_columns(source_key=mixing.SOURCE_KEY))
    )
    return mixing.with_plan(sampled_totals, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for every 50th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(embeddings).top_k(
        embeddings.filter(f"vec_id % {QUERY_EVERY} = 0")
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated lines and passages from each document and report the removed spans.

    `has_repeated_passage` flags documents that had 50 consecutive words or their entire text
    removed. `removed_chars` also counts individual removed lines, such as footers, so it can be
    nonzero for unflagged documents.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = (
        "aggregate(removed, 0L, (chars, span) -> chars + span.end - span.start)"
    )
    has_passage = "exists(removed, span -> span.kind IN ('passage', 'text'))"
    return remove_repeats(documents, recipe.REPEAT_UNITS).select(
        "doc_id",
        *named_columns(has_repeated_passage=has_passage, removed_chars=removed_chars),
        "removed",
        "text",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the output."""
    formatted = col("formatted")
    turns_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return (
        format_branches(turn_branches(conversations))
        .withColumn("turns", parse_turns(formatted))
        .withColumn(
            "trained",
            array_join(extract_trained_texts(formatted, col("loss_spans")), ""),
        )
        .select(
            "conv_id",
            *named_columns(
                n_turns="bigint(size(turns))",
                turns_sha256=f"sha2({turns_expr}, 256)",
                loss_chars="bigint(length(trained))",
                loss_sha256="sha2(trained, 256)",
                formatted_chars="bigint(length(formatted))",
            ),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *named_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')"),
        "component_id",
        *named_columns(kept="doc_id <=> component_id"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine threshold 0.95 and the smallest id in its group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    store_dir = output_dir or fresh_path(spark, "tokens")
    tokenizer_path = tokenizer_file(recipe.STORAGE_TOKENIZER, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_texts(documents, store_dir, tokenizer_path, recipe.END_ID)
    stored_docs = token_files.read_ids(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", *named_columns(n_tokens="bigint(size(ids))"), "ids_crc32"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use LSH to find the approximate top 20 neighbours by inner product for every 20th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(f"vec_id % {APPROXIMATE_QUERY_EVERY} = 0")
    return CrossPolytopeIndex.build(embeddings).nearest(queries)


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level to SentencePiece alignment, with a digest of its groups."""
    tokenizer_names = recipe.COUNTING_TOKENIZER, recipe.PIECE_MODEL
    aligner = TokenAligner(
        spark, *(tokenizer_file(name, tokenizer_dir) for name in tokenizer_names)
    )
    documents = read_table(spark, data_dir, "documents")
    return TokenLinks.build(
        documents, aligner, {"groups_sha256": _sha256_of_groups}
    ).per_document()


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return top_collocations(read_table(spark, data_dir, "documents"))


def _sha256_of_groups(groups: pa.ListArray) -> pa.Array:
    """Hash each document's groups serialised as `a1,a2|b1;a3|b2,b3`; return '' if it has none."""
    sides = (
        pc.binary_join(s.cast(pa.list_(pa.string())), ",")
        for s in groups.flatten().flatten()
    )
    serialised_groups = build_list_array(
        list_offsets(groups), pc.binary_join_element_wise(*sides, "|")
    )
    buffers = (text.as_buffer() for text in pc.binary_join(serialised_groups, ";"))
    return pa.array(
        [hashlib.sha256(b).hexdigest() if b.size else "" for b in buffers], pa.string()
    )


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in iter_lists(lists)
    ]
    return pa.array(digests, pa.string())
