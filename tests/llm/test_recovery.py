"""Test that results are unchanged when part of each shuffle's output is lost and recomputed."""

import pytest
from pyspark.sql import SparkSession

from dayzero.llm import reports
from dayzero.llm.inputs import read_table
from tests.llm.corpus import to_sorted_tuples


class ShuffleOutputTracker:
    """Wrap Spark's MapOutputTracker for shuffles registered after this object is created."""

    def __init__(self, spark: SparkSession):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().shuffleServerId()
        self._next_id = spark._jsc.sc().newShuffleId
        self._first_id = self._next_id()

    def outputs(self) -> dict[int, int]:
        """Return the number of available map outputs for each shuffle ID."""
        shuffle_ids = range(self._first_id, self._next_id())
        return {
            shuffle_id: self._tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    def lose_half(self) -> None:
        """Simulate executor loss by unregistering every second map output."""
        for shuffle_id, n_outputs in self.outputs().items():
            status = self._tracker.shuffleStatuses().get(shuffle_id)
            for map_index in range(0, n_outputs if status.isDefined() else 0, 2):
                status.get().removeMapOutput(map_index, self._executor)
        self._tracker.incrementEpoch()


@pytest.fixture(scope="module")
def split_dir(spark, samples, tmp_path_factory) -> str:
    """Write the smallest sample tables as multiple files each so that multiple tasks read them."""
    data_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "embeddings", "conversations"):
        df = read_table(spark, samples / "sf0.001", name)
        df.repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def formatted_chats(spark, data_dir):
    return reports.chat_digests(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "report",
    [
        reports.piece_digests,
        reports.document_lengths,
        reports.source_mix,
        reports.nearest_vectors,
        reports.repeated_text,
        formatted_chats,
        reports.near_duplicate_documents,
        reports.near_duplicate_vectors,
        reports.stored_tokens,
        reports.approximate_neighbours,
        reports.tokenizer_agreement,
        reports.top_phrases,
    ],
)
def test_recomputing_lost_shuffle_output_returns_same_rows(
    spark, split_dir, configure, report
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    tracker = ShuffleOutputTracker(spark)
    result = report(spark, split_dir)
    baseline = to_sorted_tuples(result)
    tracker.lose_half()
    remaining = tracker.outputs()
    assert baseline and to_sorted_tuples(result) == baseline
    restored = tracker.outputs()
    assert any(
        restored[shuffle_id] > n_outputs for shuffle_id, n_outputs in remaining.items()
    )
