"""Hashed word and character n-gram features for the quality classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dayzero.llm.arrays import (
    code_points,
    dictionary_encode_words,
    list_offsets,
    get_utf8_buffers,
    hash_words,
)

# Appended to every text, so that even an empty text has one word.
END_OF_TEXT = "</s>"
# An odd 64-bit constant (2^64 over the golden ratio) for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Subwords:
    """Features for a batch of texts, stored as hash bucket indices.

    Each word contributes its unigram, its character n-grams with boundary markers, and its bigram
    with the previous word. All bigrams that repeat a word share one bucket, so repetition is
    detected even for words unseen in training. Context-independent features are stored once per
    distinct word.

    Attributes:
        offsets: The start offset of each text in the flattened word sequence.
        slots: Each word's index in the dictionary of distinct words.
        pairs: Each word's bigram bucket.
        grams: The buckets of the distinct words and of their character n-grams.
        owners: The dictionary index of the word that each entry in `grams` belongs to.
    """

    offsets: np.ndarray
    slots: np.ndarray
    pairs: np.ndarray
    grams: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int, ngram_lengths: range) -> "Subwords":
        """Extract features from texts, which must be non-null."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()), END_OF_TEXT, " "
        )
        words, encoded = dictionary_encode_words(
            pc.utf8_ltrim_whitespace(terminated), pc.utf8_split_whitespace
        )
        offsets = list_offsets(encoded)
        slots = encoded.flatten().to_numpy()
        hashes = hash_words(words.to_pylist())

        # Every text ends with END_OF_TEXT, so rolling also puts it before each text's first word.
        current = hashes[slots]
        previous = np.roll(current, 1)
        bigram_hashes = np.where(
            previous == current, 0, previous * MULTIPLIER + current
        )

        buckets = [_hash_to_bucket(hashes, num_buckets)]
        word_indices = [np.arange(len(words), dtype=np.int32)]
        for ngram_hashes, ngram_word_indices in _hash_char_ngrams(words, ngram_lengths):
            buckets.append(_hash_to_bucket(ngram_hashes, num_buckets))
            word_indices.append(ngram_word_indices)
        return cls(
            offsets,
            slots,
            _hash_to_bucket(bigram_hashes, num_buckets),
            *map(np.concatenate, (buckets, word_indices))
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_values` over each text's features."""
        word_totals = np.bincount(self.owners, bucket_values[self.grams])
        word_feature_counts = np.bincount(self.owners)
        starts = self.offsets[:-1]
        totals = np.add.reduceat(
            word_totals[self.slots] + bucket_values[self.pairs], starts
        )
        return totals / np.add.reduceat(word_feature_counts[self.slots] + 1, starts)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        order = np.argsort(self.owners, kind="stable")
        ends = np.cumsum(np.bincount(self.owners), dtype=np.int32)
        buckets_by_word = pa.ListArray.from_arrays(
            np.insert(ends, 0, 0), self.grams[order]
        )
        for start, end in zip(self.offsets, self.offsets[1:]):
            word_buckets = (
                buckets_by_word.take(self.slots[start:end]).flatten().to_numpy()
            )
            buckets, counts = np.unique(
                np.append(word_buckets, self.pairs[start:end]), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _hash_char_ngrams(
    words: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-gram hashes and their word indices for each n-gram length."""
    padded_words = pc.binary_join_element_wise("<", words, ">", "")
    characters = code_points(get_utf8_buffers(padded_words)[0])
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(padded_words).to_numpy()
    )
    hashes = np.ones(len(characters) + 1, np.uint64)
    for length in range(1, lengths.stop):
        hashes = hashes[:-1] * MULTIPLIER + characters[length - 1 :]
        if length in lengths:
            within_word = word_indices[: len(hashes)] == word_indices[length - 1 :]
            yield hashes[within_word], word_indices[length - 1 :][within_word]


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    mixed = (hashes ^ hashes >> 32) * MULTIPLIER >> 32
    return (mixed * np.uint64(num_buckets) >> 32).astype(np.int32)
