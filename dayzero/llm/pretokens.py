"""Vectorized pre-tokenization of text blocks for a `tokenizers` JSON file.

Texts are split only where the tokenizer is guaranteed to split too: between letters, numbers,
symbols and whitespace. Around apostrophes, special tokens, whitespace runs and characters whose
category varies by Unicode version, a few pre-tokens stay merged and the library splits them itself.
"""

import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dayzero.llm.arrays import (
    code_points,
    split_texts,
    build_list_array,
    lengths_to_offsets,
    to_singleton_lists,
    get_utf8_buffers,
)

# Character classes. STICKY characters are not whitespace, but may attach to either neighbor.
LETTER, NUMBER, SIGN, STICKY, MAYBE_SPACE, SPACE, BREAK = range(7)
CLASS_OF_CATEGORY = {"L": LETTER, "N": NUMBER, "P": SIGN, "S": SIGN}

# Pre-tokenizers for which these splits are safe, with the normalizers allowed before them.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
KNOWN_PIPELINES = (
    ([BYTE_LEVEL | {"use_regex": True}], []),
    (
        [WORD_SPLIT_CONFIG, BYTE_LEVEL | {"use_regex": False}],
        [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    ),
)
PRETOKENS_PER_CALL = 256


class JsonTokenizer:
    """A broadcast tokenizer loaded from a `tokenizers` file. Never truncates, pads or adds tokens.

    Texts are left unsplit if the pipeline is not in `KNOWN_PIPELINES`. If `special_strings` is
    false, special token strings are treated as plain text.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, special_strings: bool = True
    ):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not special_strings:
            config["added_tokens"] = [
                t for t in config["added_tokens"] if not t["special"]
            ]
        tokenizer = Tokenizer.from_str(json.dumps(config))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._can_cut = _can_pretokenize(config)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._sticky = {"'"} | {
            character for character in added_token_chars if not character.isalpha()
        }

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""
        if not self._can_cut:
            return to_singleton_lists(texts)
        data, offsets = get_utf8_buffers(texts)
        padded = np.concatenate(
            [np.full(2, STICKY, np.uint8), self._byte_classes(data)]
        )
        before_prev = padded[:-2]
        prev = padded[1:-1]
        current = padded[2:]
        changes_class = (prev <= SIGN) & (prev != current)
        follows_single_break = (prev == BREAK) & (before_prev <= STICKY)
        starts_whitespace = (prev <= STICKY) & (current >= SPACE)
        is_boundary = starts_whitespace | (current <= SIGN) & (
            changes_class | follows_single_break
        )
        return split_texts(data, offsets, is_boundary)

    def count(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        counts = [lengths for lengths, _ in self._encodings(pretokens)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int32())

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        counts = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.int32)]
        for lengths, encoding in self._encodings(pretokens):
            counts.append(lengths)
            ids.append(np.array(encoding.ids, np.int32))
        return build_list_array(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )

    def _encodings(self, pretokens: pa.Array):
        encode = self._tokenizer.value.encode
        for start in range(0, len(pretokens), PRETOKENS_PER_CALL):
            batch = pretokens.slice(start, PRETOKENS_PER_CALL).to_pylist()
            encoding = encode(batch, is_pretokenized=True, add_special_tokens=False)
            word_ids = np.array(encoding.word_ids, np.int64)
            yield np.bincount(word_ids, minlength=len(batch)), encoding

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        ascii_classes = bytes(
            self._class_of(chr(code_point)) for code_point in range(128)
        )
        classes = np.frombuffer(
            bytearray(data).translate(ascii_classes.ljust(256)), np.uint8
        )
        is_multibyte = data >= 128
        unique_code_points, inverse = np.unique(
            code_points(data[is_multibyte]), return_inverse=True
        )
        characters = list(map(chr, unique_code_points))
        multibyte_classes = np.array([self._class_of(c) for c in characters], np.uint8)
        byte_lengths = np.array([len(c.encode()) for c in characters], np.int64)
        classes[is_multibyte] = np.repeat(
            multibyte_classes[inverse], byte_lengths[inverse]
        )
        return classes

    def _class_of(self, character: str) -> int:
        if character in " \t\n\v\f\r":
            return SPACE if character == " " else BREAK
        category = unicodedata.category(character)
        if category[0] == "Z" or category in ("Cc", "Cf"):
            return MAYBE_SPACE
        normalizer = self._tokenizer.value.normalizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        categories = [
            unicodedata.ucd_3_2_0.category(c)[0] for c in character + normalized
        ]
        is_unambiguous = (
            categories == [category[0]] * 2 and character not in self._sticky
        )
        return CLASS_OF_CATEGORY.get(category[0], STICKY) if is_unambiguous else STICKY


def _can_pretokenize(config: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    pretokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = get_steps(config["normalizer"], "normalizers")
    is_whitespace_sensitive = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    return not is_whitespace_sensitive and any(
        pretokenizers == known and all(step in allowed for step in normalizers)
        for known, allowed in KNOWN_PIPELINES
    )
