"""A quality classifier based on averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): a learned
embedding per hashed word or character n-gram, mean pooling per document, and a softmax layer.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from dayzero.functions.expressions import named_columns
from dayzero.llm.arrays import ROW_BYTES, rebatch_by_text_size
from dayzero.llm.inputs import TEXT, limit_arrow_batch_size, select_texts
from dayzero.llm.subwords import Subwords
from dayzero.sources.workspace import pinned

# Bytes of text per feature extraction block.
SCORING_BYTES = 4 * 2**20
TRAINING_BYTES = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Attributes:
        max_documents: Maximum number of labeled documents to train on.
        max_bytes: Maximum bytes of training text. With `max_documents`, it limits the data collected
            to the driver. Documents are sampled by a hash of their id and are never truncated.
        buckets: Number of rows in the embedding table.
        dimensions: Embedding size.
        gram_lengths: Lengths of the character n-grams.
        steps: Minimum number of gradient steps, one document each. Training runs as many full
            epochs as needed to reach it, and at least one.
        learning_rate: Initial learning rate, which decays linearly to zero.
        seed: Random seed for sampling, weight initialization and training order.
    """

    max_documents: int = 10_000
    max_bytes: int = 8 * 2**20
    buckets: int = 2**19
    dimensions: int = 8
    gram_lengths: range = range(3, 5)
    steps: int = 10_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier.

    Attributes:
        embeddings: One vector per hash bucket.
        output: The softmax weights for labels 0 and 1.
        bias: Log label frequencies, so that a text unlike the training data scores near the base
            rate instead of 0.5.
        gram_lengths: Lengths of the character n-grams.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    gram_lengths: range

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for each row's full `text`, treating null as empty.

        The score depends only on the text and requires no shuffle.
        """
        limit_arrow_batch_size(spark)
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        num_buckets = len(self.embeddings)
        gram_lengths = self.gram_lengths
        prior_log_odds = self.bias[1] - self.bias[0]

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            means = [
                Subwords.of(block["text"], num_buckets, gram_lengths).means(
                    margins.value
                )
                for block in rebatch_by_text_size(
                    [pa.record_batch({"text": texts})], SCORING_BYTES
                )
            ]
            return pa.array(
                np.exp(-np.logaddexp(0, -prior_log_odds - np.concatenate([[], *means])))
            )

        return quality(expr(TEXT))

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged and including duplicates.

        Texts are never truncated, all columns are preserved, and empty input gives empty output.
        """
        return docs.filter(self.score(docs.sparkSession) >= threshold)

    def save(self, path: str | Path) -> None:
        """Write the model to a new local file."""
        with open(path, "xb") as file:
            np.savez(file, self.embeddings, self.output, self.bias, self.gram_lengths)

    @classmethod
    def load(cls, path: str | Path) -> "QualityModel":
        """Load a model written by `save`."""
        with np.load(path) as arrays:
            *weights, lengths = arrays.values()
        return cls(*weights, range(lengths[0], lengths[-1] + 1))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a classifier to a bounded sample of labeled documents by stochastic gradient descent.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with no matching
    document are ignored. Multiple labels for one document are averaged. If there are no usable
    labels, every score is 0.5. Training is deterministic.
    """
    sample = training_sample(docs, labels, config)
    bags = [
        bag
        for block in rebatch_by_text_size(sample.to_batches(), TRAINING_BYTES)
        for bag in Subwords.of(
            block["text"], config.buckets, config.gram_lengths
        ).bags()
    ]
    return _fit_sgd(bags, sample["label"].to_numpy(), config)


def training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect `text` and `label` for a uniform sample of labeled documents, within both size limits.

    Sampling needs only ids, so the corpus text is scanned once and never shuffled.
    """
    texts = select_texts(docs)
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            *named_columns(
                label="double(avg(label))", ticket=f"xxhash64(doc_id, {config.seed})"
            )
        )
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy("ticket")
        .limit(config.max_documents)
    )
    candidates = pinned(texts.join(broadcast(sampled_labels), "doc_id"))
    sizes = candidates.groupBy("ticket").agg(
        *named_columns(size=f"sum(octet_length(text) + {ROW_BYTES})")
    )
    remaining_bytes = config.max_bytes
    selected_keys = []
    for sample_key, size in sorted(sizes.collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_keys.append(sample_key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"ticket": pa.array(selected_keys, pa.int64())})
    )
    sample = candidates.join(broadcast(keys_df), "ticket").toArrow()
    return sample.sort_by([("ticket", "ascending"), ("text", "ascending")])


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    shape = (config.buckets, config.dimensions)
    embeddings = (rng.random(shape, np.float32) * 2 - 1) / config.dimensions
    output = np.zeros((2, config.dimensions), np.float32)
    targets = np.stack([1 - labels, labels], axis=1).astype(np.float32)
    bias = np.log1p(targets.sum(axis=0))
    model = QualityModel(embeddings, output, bias, config.gram_lengths)
    epochs = max(math.ceil(config.steps / len(bags)), 1) if bags else 0
    doc_indices = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step, index in enumerate(doc_indices):
        rate = config.learning_rate * (1 - step / len(doc_indices))
        gradient_step(model, *bags[index], targets[index], rate)
    return model


def gradient_step(
    model: QualityModel,
    buckets: np.ndarray,
    frequencies: np.ndarray,
    target: np.ndarray,
    rate: float,
) -> None:
    """Update the weights in place with one SGD step on a single document's cross-entropy loss."""
    vectors = model.embeddings.take(buckets, axis=0)
    hidden = frequencies @ vectors
    logits = model.output @ hidden + model.bias
    error = rate * (np.exp(logits - np.logaddexp(*logits)) - target)
    # Divide by the bag's squared norm so the mean embedding moves equally for long and short texts.
    model.embeddings[buckets] = vectors - np.outer(
        frequencies / (frequencies @ frequencies), error @ model.output
    )
    model.output[:] -= np.outer(error, hidden)
