"""Count tokens per document without materialising the documents' token ids."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dayzero.llm.arrays import (
    dictionary_encode_words,
    list_offsets,
    build_list_array,
    segment_sums,
)
from dayzero.llm.pretokens import JsonTokenizer
from dayzero.llm.word_table import BLOCK_BYTES, WordJoin


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each text, using a `tokenizers` file.

    Tokens are counted once per distinct pre-token in the corpus. These counts are joined to each
    document's pre-token frequencies, and the products are summed.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Returns
    one row per input row, including duplicate and null ids. A null text is treated as empty and
    has no tokens. Other columns are ignored, and empty input produces no rows. The input is read
    twice; the job fails if the reads differ.
    """
    tokenizer = JsonTokenizer(docs.sparkSession, tokenizer_path)

    def dictionary_encode(block: pa.RecordBatch) -> tuple[pa.Array, pa.RecordBatch]:
        pretokens, slots = dictionary_encode_words(block["text"], tokenizer.cut)
        doc_sizes = {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]),
        }
        return pretokens, pa.record_batch(doc_sizes | _count_slot_frequencies(slots))

    def sum_token_counts(
        documents: pa.RecordBatch, tokens_per_pretoken: pa.Array
    ) -> pa.Table:
        slots = documents["slots"]
        frequencies = documents["frequencies"].flatten()
        token_counts = pc.multiply(
            tokens_per_pretoken.take(slots.flatten()).cast(pa.int64()), frequencies
        )
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": documents["n_bytes"].cast(pa.int64()),
                "n_tokens": segment_sums(list_offsets(slots), token_counts.to_numpy()),
            }
        )

    schema = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    return WordJoin(dictionary_encode, tokenizer.count, sum_token_counts, schema).apply(
        docs, block_bytes
    )


def _count_slot_frequencies(slots: pa.ListArray) -> dict[str, pa.ListArray]:
    """Return each document's distinct slots (dictionary indices) and their frequencies."""
    packed_keys = (
        pc.list_parent_indices(slots).to_numpy() << 32 | slots.flatten().to_numpy()
    )
    packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
    offsets = np.searchsorted(packed_keys, np.arange(len(slots) + 1) << 32)
    return {
        "slots": build_list_array(offsets, packed_keys.astype(np.int32)),
        "frequencies": build_list_array(offsets, frequencies.astype(np.int32)),
    }
