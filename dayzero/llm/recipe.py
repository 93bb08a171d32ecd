"""Settings for the standard corpus build, shared by its reports and its pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayzero.functions.expressions import Sql, named_columns
from dayzero.llm import mixing, quality
from dayzero.llm.inputs import read_table
from dayzero.llm.units import DedupUnits
from dayzero.operators.running import with_prefix_sums

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
STORAGE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

REPEAT_UNITS = DedupUnits("line", passage_words=50)

# Hold out the labels of one third of the documents to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"
WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the classifier on the `quality` labels in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    documents = read_table(spark, data_dir, "documents")
    return quality.train(
        documents, labels.select("doc_id", *named_columns(label="quality"))
    )


def mix_plan(docs: DataFrame, size: Sql = mixing.WORD_COUNT) -> DataFrame:
    """Plan a corpus-sized mix, assigning weights round-robin to sources sorted by name, nulls last."""
    sizes = mixing.source_sizes(docs, size)
    weights = with_prefix_sums(
        sizes, [col("source").asc_nulls_last()], position="1"
    ).select(
        "source",
        *named_columns(weight=f"array{WEIGHT_CYCLE}[position % {len(WEIGHT_CYCLE)}]"),
    )
    return mixing.plan_mix(sizes, weights, share=1.0, max_repeats=MAX_REPEATS)
