"""Five-stage pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes Parquet output that the next stage reads. A rerun with the same output directory
resumes after the last completed stage, provided its input files, recipe, code and tokenizer are
unchanged. Otherwise the stage is recomputed.
"""

import argparse
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from dayzero.llm import recipe
from dayzero.llm.inputs import read_table, tokenizer_file
from dayzero.llm.mixing import mix
from dayzero.llm.provenance import digest, files_digest, recipe_digest
from dayzero.llm.repeats import remove_repeats
from dayzero.llm.sentence_pieces import SentencePieceModel
from dayzero.llm.simhash import drop_near_duplicates
from dayzero.session import build_session
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, run_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows get the
    same prediction, and other columns are preserved. If there are no labels, all rows are kept.
    Empty input produces empty output.
    """
    return recipe.quality_model(spark, sf_dir).accepted(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash group.

    Texts are hashed without truncation, and null and empty texts form a regular group. Ties on id
    and text are broken by the remaining columns, and the selected row is kept intact. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that become empty as a result.

    Texts are searched without truncation, and null or empty texts pass through unchanged. `n_chars`
    is recomputed for modified texts, and other columns are preserved. Rows with the same id and
    text get the same edits and are not treated as duplicates of each other. Empty input produces
    empty output.
    """
    packed_docs = docs.select(
        struct("*").dropFields("text").alias("rest"), "doc_id", "text"
    )
    is_modified = size("removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("rest.n_chars"))
    columns = {name: col("rest")[name] for name in docs.columns}
    columns |= {"text": col("text"), "n_chars": n_chars}
    return (
        remove_repeats(packed_docs, recipe.REPEAT_UNITS)
        .filter(~is_modified | (col("text") != ""))
        .select(*(columns[name].alias(name) for name in docs.columns))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, treating null as a source.

    Documents are weighted by word count, so null and empty texts have zero weight but are still
    sampled. Copies keep the id and all other columns, and rows with the same id get the same number
    of copies. Empty input produces empty output.
    """
    return mix(docs, recipe.mix_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece `ids` and a hash of the decoded text for each row, including duplicates.

    Texts are encoded without truncation, and null or empty text yields only the BOS and EOS ids.
    Other columns are dropped. Empty input produces empty output.
    """
    model = SentencePieceModel(spark, tokenizer_file(recipe.PIECE_MODEL))
    encoded = model.encode(docs, derived={"decoded": model.decode_lists})
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    output_dir = output_dir or fresh_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_digests = map(files_digest, (docs, read_table(spark, sf_dir, "labels")))
    fingerprint = digest(*input_digests, recipe_digest(), Path(__file__).read_bytes())
    for name, stage in STAGES:
        tokenizer_bytes = (
            name == "sentencepiece" and tokenizer_file(recipe.PIECE_MODEL).read_bytes()
        )
        fingerprint = digest(fingerprint, name, tokenizer_bytes)
        path = f"{output_dir}/{name}"
        if not StoredTable(spark, path, docs.schema).comes_from(fingerprint):
            with run_scope():
                stage_output = stage(spark, docs, sf_dir)
                StoredTable(spark, path, stage_output.schema).replace(
                    stage_output, fingerprint
                )
        docs = StoredTable.latest(spark, path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Build a tokenised training mix.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the table of each stage")
    arguments = parser.parse_args()
    result = run(build_session(), arguments.data_dir, arguments.output_dir)
    result.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
