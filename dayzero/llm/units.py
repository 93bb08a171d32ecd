"""Split text into units for deduplication and remove duplicate spans."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from dayzero.llm.arrays import (
    split_texts,
    list_offsets,
    lengths_to_offsets,
    segment_sums,
    get_utf8_buffers,
    hash_words,
)

WHITESPACE = b" \t\n\v\f\r"
LINE_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}
# Duplicate kinds, ordered from narrowest to widest scope.
LINE, PASSAGE, WHOLE_TEXT = range(3)
# (start, end, duplicate kind)
TypedSpan = tuple[int, int, int]


@dataclass(frozen=True)
class DedupUnits:
    """Defines the text units compared during deduplication.

    Units match if their words match, ignoring case, Unicode compatibility forms and whitespace.
    Each full text is also a unit, so duplicate texts are removed regardless of length or line
    wrapping. Lines or paragraphs with no letters or digits, such as a closing brace or horizontal
    rule, are structural and not units. They are removed only within a duplicate passage or text.

    Line matching misses passages that are pasted mid-line or rewrapped, and a passage can start at
    any word. Each passage therefore selects a shorter n-gram as its content-defined anchor
    (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), and adjacent passages with the same anchor
    are merged into one unit, an anchor span. All copies of a passage have the same anchor, so
    passage-level comparison is needed only for spans that share an anchor but differ in content.

    Attributes:
        kind: "line", or "paragraph" for text delimited by blank lines.
        min_chars: Minimum number of non-whitespace characters for a line or paragraph to be
            compared.
        passage_words: Minimum passage length in words. Duplicates at least this long are detected
            in full at any offset. If None, only lines or paragraphs and full texts are compared.
    """

    kind: str = "line"
    min_chars: int = 1
    passage_words: int | None = 50

    def __post_init__(self):
        if self.kind not in LINE_BREAKS_BETWEEN:
            raise ValueError(f"A unit is a line or a paragraph, not a {self.kind}.")

    @property
    def kinds(self) -> dict[int, str]:
        """Mapping from duplicate kind to its label."""
        return {LINE: self.kind, PASSAGE: "passage", WHOLE_TEXT: "text"}

    def find(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each unit's `row`, byte range (`start`, `end`), `kind` and digest (`high`, `low`).

        For an anchor span, `high` is the anchor hash.
        """
        words = _Words.of(texts)
        units = words.units(*self._whole(words))
        if not self.passage_words or len(words.rows) < self.passage_words:
            return units
        anchor_spans = self._stretches(words)
        return {
            name: np.concatenate([units[name], anchor_spans[name]]) for name in units
        }

    def passages(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Expand the given units into passages, returning the same fields as `find`.

        A unit too short to contain a passage is returned as a single passage.
        """
        words = _Words.of(texts)
        passage_length = self.passage_words or len(words.rows)
        position_keys = (words.rows << 32) + words.starts
        start_idx, ends = (
            np.searchsorted(position_keys, (rows << 32) + bound)
            for bound in (starts, ends)
        )
        counts = np.maximum(ends - start_idx - passage_length, 0) + 1
        start_idx = np.repeat(
            start_idx - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        ends = np.minimum(start_idx + passage_length, np.repeat(ends, counts))
        return words.units(*np.unique([start_idx, ends], axis=1), PASSAGE)

    def _whole(self, words: "_Words") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range [start, end) and kind of each line, paragraph or full-text unit."""
        is_text_start = np.diff(words.rows, prepend=-1) > 0
        follows_break = (
            np.diff(words.lines, prepend=0) >= LINE_BREAKS_BETWEEN[self.kind]
        )
        bounds = np.append(
            np.flatnonzero(is_text_start | follows_break), len(words.rows)
        )
        has_min_chars = (
            np.diff(lengths_to_offsets(words.lengths)[bounds]) >= self.min_chars
        )
        is_unit = has_min_chars & (segment_sums(bounds, words.has_letter_or_digit) > 0)
        text_bounds = np.append(np.flatnonzero(is_text_start), len(words.rows))
        starts = np.concatenate([text_bounds[:-1], bounds[:-1][is_unit]])
        ends = np.concatenate([text_bounds[1:], bounds[1:][is_unit]])
        # Deduplicate ranges so a single-line text is not flagged as a duplicate of its own line.
        _, unique_idx = np.unique(starts << 32 | ends, return_index=True)
        return (
            starts[unique_idx],
            ends[unique_idx],
            np.where(unique_idx < len(text_bounds) - 1, WHOLE_TEXT, LINE),
        )

    def _stretches(self, words: "_Words") -> dict[str, np.ndarray]:
        """Return the anchor spans as units, anchoring each passage on its minimum-hash n-gram."""
        max_anchor_offset = self.passage_words // 5
        ngram_size = self.passage_words - max_anchor_offset
        prefix_sums = np.insert(np.cumsum(words.hashes), 0, 0)
        ngram_hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        anchor_offsets = sliding_window_view(
            ngram_hashes, max_anchor_offset + 1
        ).argmin(axis=1)
        passages = np.flatnonzero(
            words.rows[: len(anchor_offsets)] == words.rows[self.passage_words - 1 :]
        )
        anchors, first_idx, counts = np.unique(
            passages + anchor_offsets[passages], return_index=True, return_counts=True
        )
        starts = passages[first_idx]
        units = words.units(starts, starts + counts - 1 + self.passage_words, PASSAGE)
        return units | {"high": ngram_hashes[anchors].view(np.int64)}


@dataclass(frozen=True)
class _Words:
    """Per-word arrays for a block: row, line, byte range and properties of the normalized word."""

    rows: np.ndarray
    lines: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    has_letter_or_digit: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = get_utf8_buffers(texts)
        is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        segments = split_texts(data, offsets, np.diff(is_space, prepend=True))
        segment_offsets = get_utf8_buffers(segments.flatten())[1]
        word_idx = np.flatnonzero(~is_space[segment_offsets[:-1]])
        encoded = segments.flatten().take(word_idx).dictionary_encode()
        vocab_idx = encoded.indices.to_numpy()
        normalized = [
            unicodedata.normalize("NFKC", w).casefold()
            for w in encoded.dictionary.to_pylist()
        ]
        has_alnum = np.asarray(
            pc.match_substring_regex(encoded.dictionary, r"[\pL\pN]")
        )
        rows = np.searchsorted(list_offsets(segments), word_idx, side="right") - 1
        return cls(
            rows=rows,
            lines=np.searchsorted(
                np.flatnonzero(data == ord("\n")), segment_offsets[word_idx]
            ),
            starts=segment_offsets[word_idx] - offsets[rows],
            ends=segment_offsets[word_idx + 1] - offsets[rows],
            lengths=np.fromiter(map(len, normalized), np.int32)[vocab_idx],
            has_letter_or_digit=has_alnum[vocab_idx],
            hashes=hash_words(normalized)[vocab_idx],
        )

    def units(
        self, start_idx: np.ndarray, end_idx: np.ndarray, kinds: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        """Return the location, kind and digest of each word range [start_idx, end_idx)."""
        hashes = memoryview(self.hashes)
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(start_idx.tolist(), end_idx.tolist())
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        return {
            "row": self.rows[start_idx],
            "start": self.starts[start_idx],
            "end": self.ends[end_idx - 1],
            "kind": np.full(len(start_idx), kinds, np.int8),
            "high": high,
            "low": low,
        }


def remove_spans(text: str, spans: Iterable[TypedSpan]) -> tuple[str, list[TypedSpan]]:
    """Remove byte spans from the text and return the remaining text and the removed spans.

    The returned spans use character offsets into the original text. Around each removed span, the
    whitespace on the side with more line breaks is kept. Removing a leading span also strips the
    whitespace before the first remaining word, and removing every word leaves an empty string.
    """
    data = text.encode()
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end, kind in _merge_spans(data, spans):
        left, right = start, end
        while left > byte_offset and data[left - 1] in WHITESPACE:
            left -= 1
        while right < len(data) and data[right] in WHITESPACE:
            right += 1
        if left == 0:
            start, end = 0, right
        elif right < len(data) and data.count(b"\n", left, start) > data.count(
            b"\n", end, right
        ):
            end = right
        else:
            start = left
        kept_parts.append(data[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = char_start + len(data[start:end].decode())
        removed_spans.append((char_start, char_offset, kind))
    return "".join(kept_parts) + data[byte_offset:].decode(), removed_spans


def _merge_spans(data: bytes, spans: Iterable[TypedSpan]) -> list[TypedSpan]:
    """Merge spans that overlap or are separated only by whitespace, keeping the widest kind."""
    merged = []
    for start, end, kind in sorted(spans):
        if merged and not data[merged[-1][1] : start].strip():
            start, prev_end, prev_kind = merged.pop()
            end = max(prev_end, end)
            kind = max(prev_kind, kind)
        merged.append((start, end, kind))
    return merged
