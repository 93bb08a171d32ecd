"""Test reply-tree branch selection against all root-to-leaf paths, and formatting round trips.

All messages are synthetic.
"""

import hashlib
import math
import random
from itertools import groupby
from operator import itemgetter

from pyspark.sql.functions import col

from dayzero.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_branches,
    format_chats,
    parse_turns,
    extract_trained_texts,
)
from dayzero.llm.inputs import read_table
from dayzero.llm.reply_trees import best_branches, turn_branches
from dayzero.llm.reports import chat_digests
from tests.llm.corpus import (
    has_python_stage,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, assistant_hash = (
        hashlib.sha256(t.encode()) for t in (transcript, assistant_text)
    )
    return (
        len(turns),
        transcript_hash.hexdigest(),
        len(assistant_text),
        assistant_hash.hexdigest(),
    )


def test_best_branches_match_reference_on_random_trees(spark):
    rng, rows, expected = random.Random(8), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (21, 1), (40, 3), (60, 60), (30, 5)]
    ):
        parents = [None] + [
            max(n - rng.randint(1, max_parent_offset), 0) for n in range(1, size)
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[0]]
        for n in range(1, size):
            paths.append(paths[parents[n]] + [n])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        ranked = sorted(
            (-sum(scores[n] for n in p) / len(p), -len(p), p[-1], p) for p in leaf_paths
        )
        for rank, (score, _, _, path) in enumerate(ranked[:3], 1):
            expected += [
                (conv_id, rank, abs(score), t, "user", str(n))
                for t, n in enumerate(path)
            ]
    messages = with_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert to_sorted_tuples(best_branches(messages, branches=3)) == to_sorted_tuples(
        expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, 99, "user", "orphan", None), (1, 2, 1, "assistant", "kept", math.nan)]
        * 2,
        (1, 3, 1, "assistant", "worse", -1.0),
        *[(2, 1, 2, "user", "round", 9.0), (2, 2, 1, "user", "and round", 9.0)],
        *[(2, 3, 2, "user", "under", 9.0), (2, 4, 4, "user", "itself", 9.0)],
        *[(None, 1, None, None, None, None), (None, None, 1, "assistant", "é<s>", 1.0)],
    ]
    chats = format_chats(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    assert {
        row.conv_id: (row.formatted, list(map(tuple, row.loss_spans))) for row in chats
    } == {
        1: ("<s><|user|>\norphan</s>\n<|assistant|>\nkept</s>\n", [(37, 41)]),
        None: ("<s><||>\n</s>\n<|assistant|>\né<\\s></s>\n", [(27, 32)]),
    }


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(9)
    parts = [
        *CONTROL_STRINGS,
        *"<>|[]\\/\n$s😀",
        "INST]",
        "/s>",
        "|>\n",
        "</s>\n",
        "\\\\",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    chats = {
        n: [
            (make_adversarial_text(), make_adversarial_text()),
            ("assistant", make_adversarial_text()),
        ]
        for n in range(400)
    }
    chats[400] = [
        ("assistant", "l😀ng " * 100_000),
        ("assistant", ""),
        ("assistant", "é" * 3_000),
    ]
    rows = [
        (n, turn, *message)
        for n, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    conversations = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    formatted = col("formatted")
    parsed = format_branches(turn_branches(conversations)).select(
        "conv_id",
        parse_turns(formatted),
        extract_trained_texts(formatted, col("loss_spans")),
    )
    assert {
        n: (list(map(tuple, turns)), trained_texts)
        for n, turns, trained_texts in parsed.collect()
    } == {
        n: (turns, [text for role, text in turns if role == "assistant"])
        for n, turns in chats.items()
    }
    escaped = " ".join(
        text for (text,) in conversations.select(escape(col("text"))).collect()
    )
    assert not any(control in escaped for control in CONTROL_STRINGS)


def test_keeps_duplicate_rows_and_tied_or_null_turn_numbers(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(2, *row[1:]) for row in reversed(rows)] + [(None, 5, None, None)]
    report = chat_digests(spark.createDataFrame(rows, TURNS_SCHEMA)).drop(
        "formatted_chars"
    )
    actual = {row.conv_id: row[1:] for row in report.collect()}
    valid_digests = [
        digests([("user", text) for text in (*tied, "last")]) for tied in ("aab", "baa")
    ]
    assert actual[1] == actual[2] in valid_digests
    assert actual[None] == digests([("", "")])


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_report_matches_reference_on_sample_conversations(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [
        (n, *digests([r[2:] for r in turns]))
        for n, turns in groupby(rows, itemgetter(0))
    ]
    report = chat_digests(read_table(spark, sample_dir, "conversations"))
    assert not has_python_stage(report)
    assert to_sorted_tuples(report.drop("formatted_chars")) == to_sorted_tuples(
        expected
    )
