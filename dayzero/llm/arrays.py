"""Vectorised Arrow and NumPy helpers for processing blocks of documents within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64
# Batch size for word splitting, which needs many times the size of its input in memory.
CUT_BYTES = 2**20


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about `block_bytes` bytes of `text`, never splitting a text.

    Block boundaries depend on row order, but not on the input batch boundaries.
    """

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            bytes_seen = offsets[-1]
            runs = np.unique(
                offsets[:-1] // block_bytes, return_index=True, return_counts=True
            )
            for block_id, start, num_rows in zip(*runs):
                yield block_id, batch.slice(start, num_rows)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to the flattened values."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets into that buffer."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def split_texts(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> pa.ListArray:
    """Split each text before every byte flagged in `start_mask`, without copying the data."""
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    boundaries = np.flatnonzero(start_mask).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return build_list_array(np.searchsorted(boundaries, offsets), segments)


def to_singleton_lists(texts: pa.Array) -> pa.ListArray:
    """Wrap each text in a single-element list."""
    return build_list_array(np.arange(len(texts) + 1), texts.cast(pa.string()))


def dictionary_encode_words(
    texts: pa.Array, split_words: Callable[[pa.Array], pa.ListArray]
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into words and return the distinct words and each text's indices into them."""
    batches = rebatch_by_text_size([pa.record_batch({"text": texts})], CUT_BYTES)
    words = pa.concat_arrays([split_words(batch["text"]) for batch in batches])
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, build_list_array(list_offsets(words), encoded.indices)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def gather_token_ids(
    word_indices: pa.ListArray,
    word_token_ids: pa.ListArray,
    first: int | None = None,
    last: int | None = None,
) -> pa.ListArray:
    """Concatenate the token ids of each document's words in order.

    If given, `first` is prepended and `last` is appended to every document.
    """
    per_word = word_token_ids.take(word_indices.flatten())
    ids = per_word.flatten().to_numpy()
    offsets = list_offsets(per_word)[list_offsets(word_indices)]
    for special_id, offset_slice in ((first, slice(None, -1)), (last, slice(1, None))):
        if special_id is not None:
            ids = np.insert(ids, offsets[offset_slice], special_id)
            offsets = offsets + np.arange(len(offsets))
    return build_list_array(offsets, ids)


def iter_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over a numeric list array, yielding each list as a NumPy array."""
    values = lists.flatten().to_numpy()
    offsets = list_offsets(lists)
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))
