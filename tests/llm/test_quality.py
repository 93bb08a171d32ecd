"""Test the quality classifier on held-out documents and edge cases."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dayzero.llm import quality
from dayzero.llm.quality import QualityModel, TrainingConfig, train, training_sample
from dayzero.llm.reports import quality_scores
from dayzero.llm.subwords import Subwords
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    read_table_rows,
    to_sorted_tuples,
)

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=4_096, steps=600)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT")


def make_low_quality_text(seed: int) -> str:
    """Generate either uppercase text with exclamation marks or a single repeated word."""
    return (
        make_prose(30, seed).upper().replace(" ", "!! ")
        if seed % 4
        else f"{make_prose(1, seed)} " * 30
    )


def reference_features(text: str, n_buckets: int) -> Counter:
    """Count a text's words, word bigrams and character 3- and 4-grams per hash bucket."""
    multiplier = 0x9E3779B97F4A7C15
    words = [*text.split(), "</s>"]

    def polynomial_hash(*values: int) -> int:
        return (
            sum(v * multiplier**power for power, v in enumerate(reversed(values)))
            % 2**64
        )

    hashes = [xxhash.xxh3_64_intdigest(word) for word in words]
    bigram_hashes = [
        0 if a == b else polynomial_hash(a, b)
        for a, b in zip([hashes[-1], *hashes], hashes)
    ]
    padded_words = [f"<{word}>" for word in words]
    ngrams = [
        w[i : i + n]
        for w in padded_words
        for n in (3, 4)
        for i in range(len(w) - n + 1)
    ]
    features = [
        *hashes,
        *bigram_hashes,
        *(polynomial_hash(1, *map(ord, ngram)) for ngram in ngrams),
    ]
    return Counter(
        (polynomial_hash(h ^ h >> 32, 0) >> 32) * n_buckets >> 32 for h in features
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        (n, make_prose(30, n) if n % 2 else make_low_quality_text(n)) for n in range(80)
    ] + [(80, None), (None, "x")]
    labels = [(n, n % 2) for n in range(81)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    return train(
        documents(spark, rows), make_labels_df(spark, labels), SMALL_TRAINING_CONFIG
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert sorted(scores) == [
        i for (i,) in read_table_rows(sample_dir, "documents", "doc_id")
    ]
    assert all(
        r.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, r in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores.values())
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [
            scores[i].predicted == q
            for i, q in labels
            if q == label and scores[i].held_out
        ]
        assert np.mean(correct) >= min_recall


def test_features_match_reference():
    texts = [
        "",
        "a",
        "né né\t中한😀\nb a",
        make_prose(200),
        make_low_quality_text(1),
        make_low_quality_text(4),
    ]
    bags = Subwords.of(pa.array(texts), 4_096, range(3, 5)).bags()
    for text, (buckets, freqs) in zip(texts, bags, strict=True):
        counts = reference_features(text, 4_096)
        expected = {bucket: count / counts.total() for bucket, count in counts.items()}
        assert dict(zip(buckets.tolist(), freqs.tolist())) == pytest.approx(expected)


def test_gradient_step_matches_numerical_cross_entropy_gradient():
    rng = np.random.default_rng(1)
    bag = {0: 0.75, 2: 0.25}
    target = [0.2, 0.8]
    weights = rng.normal(size=(5, 3))
    bias = np.array([0.1, -0.3])

    def loss(params: np.ndarray) -> float:
        mean = [
            sum(freq * params[bucket][d] for bucket, freq in bag.items())
            for d in range(3)
        ]
        exp_logits = [
            math.exp(sum(params[3 + label] * mean) + bias[label]) for label in (0, 1)
        ]
        return -sum(
            prob * math.log(exp_logit / sum(exp_logits))
            for prob, exp_logit in zip(target, exp_logits)
        )

    perturbations = np.eye(15).reshape(15, 5, 3) * 1e-6
    gradient = np.reshape(
        [(loss(weights + h) - loss(weights - h)) / 2e-6 for h in perturbations], (5, 3)
    )
    gradient[:3] /= 0.75**2 + 0.25**2
    updated_weights = weights.copy()
    model = QualityModel(updated_weights[:3], updated_weights[3:], bias, range(3, 5))
    quality.gradient_step(
        model, *map(np.array, ([*bag], [*bag.values()], target)), rate=0.5
    )
    assert updated_weights == pytest.approx(weights - 0.5 * gradient, abs=1e-7)


@pytest.mark.parametrize("steps, passes", [(7, 1), (41, 2)])
def test_training_visits_every_sampled_document_equally_often(
    spark, monkeypatch, steps, passes
):
    visits = Counter()
    monkeypatch.setattr(
        quality, "gradient_step", lambda _, bag, *args: visits.update([tuple(bag)])
    )
    docs = documents(spark, [(n, make_prose(5, n)) for n in range(40)])
    train(
        docs,
        make_labels_df(spark, [(n, n % 2) for n in range(40)]),
        replace(SMALL_TRAINING_CONFIG, steps=steps),
    )
    assert list(visits.values()) == [passes] * 40


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    scored = (
        documents(spark, make_edge_case_rows())
        .select("text", model.score(spark))
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows())
    for text, score in scored:
        subwords = Subwords.of(
            pa.array([text or ""]),
            SMALL_TRAINING_CONFIG.buckets,
            SMALL_TRAINING_CONFIG.gram_lengths,
        )
        ((buckets, freqs),) = subwords.bags()
        mean = freqs.astype(float) @ model.embeddings[buckets]
        exp_logits = np.exp(model.output @ mean + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_filter_scores_full_text_and_leaves_accepted_rows_unchanged(spark, model):
    clean_row = (1, make_prose(50, 901))
    unseen_word_row = (2, "qwx " * 50)
    docs = documents(
        spark,
        [
            clean_row,
            clean_row,
            unseen_word_row,
            (3, make_prose(500, 902) + make_low_quality_text(903) * 200),
        ],
    )
    assert to_sorted_tuples(model.accepted(docs)) == to_sorted_tuples(
        docs.filter("doc_id = 1")
    )
    assert model.accepted(documents(spark, [])).count() == 0


def test_model_save_load_round_trip(model, tmp_path):
    model.save(tmp_path / "model")
    loaded = QualityModel.load(tmp_path / "model")
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )


def test_scores_are_one_half_without_training_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    untrained = train(docs, make_labels_df(spark, []), SMALL_TRAINING_CONFIG)
    assert to_sorted_tuples(docs.select(untrained.score(spark))) == [(0.5,), (0.5,)]


def test_training_sample_respects_document_and_byte_limits_without_truncating(spark):
    docs = documents(spark, [(n, "x" * (10**6 if n % 2 else 936)) for n in range(40)])
    labels = make_labels_df(spark, [(n, 1) for n in range(40)])
    assert (
        len(
            training_sample(
                docs, labels, replace(SMALL_TRAINING_CONFIG, max_documents=3)
            )
        )
        == 3
    )
    sample = training_sample(
        docs, labels, replace(SMALL_TRAINING_CONFIG, max_bytes=7_500)
    )
    assert sample["text"].to_pylist() == ["x" * 936] * 7
