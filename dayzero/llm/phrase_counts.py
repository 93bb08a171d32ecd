"""Exact per-language n-gram counts for a corpus.

An n-gram (`phrase`) is a run of consecutive words within one text segment, joined by spaces. Each
task pre-aggregates one block of documents at a time, so even the most frequent n-gram is shuffled
only once per block. N-grams with the same language, count and bucket are packed into one row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns
from dayzero.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    get_utf8_buffers,
    hash_words,
)
from dayzero.llm.inputs import TEXT, limit_arrow_batch_size
from dayzero.llm.subwords import MULTIPLIER
from dayzero.operators.skew import shuffle_partitions

# Segment delimiters, word delimiters within a segment, and the code used for a null language.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 8 * 2**20
PACKED_COUNTS_SCHEMA = "bucket INT, lang STRING, count BIGINT, phrases STRING"
# Bigrams per 64-bit Bloom filter word. The filter is capped at 2^21 words (16 MB).
PAIRS_PER_FILTER_WORD = 2
MAX_FILTER_BITS = 21
BITS_PER_PAIR = 5


def count_unigrams_and_bigrams(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for every unigram and bigram.

    The row with an empty phrase holds the total word count for its language.
    """

    def find_starts(words: "Words") -> Iterator[tuple[int, np.ndarray]]:
        all_positions = np.arange(len(words.slots), dtype=np.int32)
        yield from (
            (0, all_positions),
            (1, all_positions),
            (2, np.flatnonzero(words.continues)),
        )

    return _count_ngrams(docs, find_starts, block_bytes)


def extension_counts(
    docs: DataFrame, bigrams: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the trigrams that start or end with one of the materialized `bigrams` (`lang`, `phrase`).

    The bigrams are broadcast as a size-capped Bloom filter, so the result may include a few false
    positives, or many if there are tens of millions of bigrams. Every count is still exact.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bigram_bloom_filter(bigrams)
    )

    def find_starts(words: "Words") -> Iterator[tuple[int, np.ndarray]]:
        bigram_starts = np.flatnonzero(words.continues)
        indices, masks = _get_bloom_positions(
            words.hashes(bigram_starts, 2), len(bloom_filter.value)
        )
        is_match = np.zeros(len(words.slots), bool)
        is_match[bigram_starts] = bloom_filter.value[indices] & masks == masks
        is_trigram = words.continues[:-1] & words.continues[1:]
        yield 3, np.flatnonzero(is_trigram & (is_match[:-1] | is_match[1:]))

    return _count_ngrams(docs, find_starts, block_bytes)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded word sequence of a block of texts, with ASCII letters lowercased.

    Attributes:
        vocabulary: The distinct words.
        languages: The distinct languages.
        slots: For each word, its index in `vocabulary`.
        language_slots: For each word, the index of its language in `languages`.
        continues: For each word, whether another follows in the same segment.
        vocabulary_hashes: The hash of each distinct word.
    """

    vocabulary: pa.StringArray
    languages: pa.StringArray
    slots: np.ndarray
    language_slots: np.ndarray
    continues: np.ndarray
    vocabulary_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, languages: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        data, offsets = get_utf8_buffers(texts)
        data = data.tobytes()
        in_word = ~_ascii_mask(data, SEGMENT_DELIMITERS + WORD_DELIMITERS)
        is_segment_end = _ascii_mask(data, SEGMENT_DELIMITERS)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = in_word[:-1] & in_word[1:]
        is_mid_word[offsets] = False
        word_starts, word_ends = (
            np.flatnonzero(in_word & ~mask)
            for mask in (is_mid_word[:-1], is_mid_word[1:])
        )
        buffers = (
            lengths_to_offsets(word_ends + 1 - word_starts).astype(np.int32),
            data.lower().translate(None, SEGMENT_DELIMITERS + WORD_DELIMITERS),
        )
        words = pa.StringArray.from_buffers(
            len(word_starts), *map(pa.py_buffer, buffers)
        )
        words = words.dictionary_encode()
        languages = languages.dictionary_encode()

        text_word_offsets = np.searchsorted(word_starts, offsets)
        is_segment_start = np.zeros(len(word_starts) + 1, bool)
        is_segment_start[text_word_offsets] = True
        is_segment_start[
            np.searchsorted(word_starts, np.flatnonzero(is_segment_end))
        ] = True
        return cls(
            words.dictionary,
            languages.dictionary.cast(pa.string()),
            words.indices.to_numpy(),
            np.repeat(languages.indices.to_numpy(), np.diff(text_word_offsets)),
            ~is_segment_start[1:],
            hash_words(words.dictionary.to_pylist()),
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words at each start, together with its language."""
        hashes = hash_words(self.languages.to_pylist())[self.language_slots[starts]]
        for offset in range(length):
            hashes = (
                hashes ^ self.vocabulary_hashes[self.slots[starts + offset]]
            ) * MULTIPLIER
            hashes ^= hashes >> 32
        return hashes

    def tally(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative start and the count for each distinct n-gram at `starts`."""
        group_ids = self.language_slots[starts]
        for offset in range(length):
            keys = group_ids.astype(np.int64) << 32 | self.slots[starts + offset]
            group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        counts = np.bincount(group_ids)
        representatives = np.zeros(len(counts), starts.dtype)
        representatives[group_ids] = starts
        return representatives[counts > 0], counts[counts > 0]

    def phrases(self, starts: np.ndarray, length: int) -> pa.StringArray:
        """Return the text of the n-gram of `length` words at each start."""
        parts = [
            self.vocabulary.take(self.slots[starts + offset])
            for offset in range(length)
        ]
        return (
            pc.binary_join_element_wise(*parts, " ")
            if parts
            else pa.repeat("", len(starts))
        )


def _count_ngrams(
    docs: DataFrame,
    find_starts: Callable[[Words], Iterator[tuple[int, np.ndarray]]],
    block_bytes: int,
) -> DataFrame:
    """Count the n-grams whose lengths and start positions `find_starts` yields for each block."""
    limit_arrow_batch_size(docs.sparkSession)
    num_buckets = shuffle_partitions(docs)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            words = Words.of(block["text"], block["lang"])
            for length, starts in find_starts(words):
                yield _pack_counts(
                    words, *words.tally(starts, length), length, num_buckets
                )

    language_expr = f"make_valid_utf8(coalesce(string(lang), '{UNKNOWN_LANGUAGE}'))"
    return (
        docs.select(*named_columns(lang=language_expr, text=TEXT))
        .mapInArrow(pre_aggregate, PACKED_COUNTS_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .select(
            "bucket",
            "lang",
            "count",
            *named_columns(phrase=r"explode(split(phrases, '\n'))"),
        )
        .groupBy("bucket", "lang", "phrase")
        .agg(*named_columns(count="sum(count)"))
        .drop("bucket")
    )


def _pack_counts(
    words: Words, starts: np.ndarray, counts: np.ndarray, length: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack distinct n-grams into one row per bucket, language and count."""
    bucket_ids = (words.hashes(starts, length) % num_buckets).astype(np.int32)
    keys = bucket_ids, words.language_slots[starts], counts
    order = np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in keys]
    )
    is_group_start = np.zeros(len(order), bool)
    for key in keys:
        is_group_start |= np.diff(key[order], prepend=-1) != 0
    bucket_ids, language_indices, counts = (key[order[is_group_start]] for key in keys)
    offsets = np.append(np.flatnonzero(is_group_start), len(order))
    phrases = pc.binary_join(
        build_list_array(offsets, words.phrases(starts[order], length)), "\n"
    )
    columns = bucket_ids, words.languages.take(language_indices), counts, phrases
    return pa.record_batch(list(columns), ["bucket", "lang", "count", "phrases"])


def _ascii_mask(data: bytes, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.translate(bytes(n in characters for n in range(256))), bool
    )


def _build_bigram_bloom_filter(bigrams: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter sized by bigram count. Each bigram sets bits in one 64-bit word."""
    size = 2 ** min(
        (bigrams.count() // PAIRS_PER_FILTER_WORD).bit_length(), MAX_FILTER_BITS
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["phrase"], batch["lang"])
            indices, masks = _get_bloom_positions(
                words.hashes(np.flatnonzero(words.continues), 2), size
            )
            yield pa.record_batch({"place": indices, "bits": masks.view(np.int64)})

    merged_masks = (
        bigrams.select("lang", "phrase")
        .mapInArrow(compute_masks, "place INT, bits BIGINT")
        .groupBy("place")
        .agg(*named_columns(bits="bit_or(bits)"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.uint64)
    bloom_filter[merged_masks["place"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _get_bloom_positions(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask in a Bloom filter of `size` 64-bit words."""
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_PER_PAIR):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32 & size - 1).astype(np.int32), masks
