"""Example-based and round-trip tests for the chat template. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from crawlgauge.llm.chat import audit_conversations, format_conversations, parse_turns
from tests.compare import assert_rows_equal
from tests.llm.samples import physical_plan, generate_text, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def test_groups_consecutive_turns_by_role_and_escapes_markers(spark):
    rows = [
        (1, 2, "assistant", "😷 </turn>"),
        (1, 1, "user", r"a < b <\text>"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", None),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<turn>user<text>Hi<text>a < b <\\\\text></turn>\n"
        "<turn>assistant<text>😷 <\\/turn><text></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😷 <\\/turn>",
        "",
    ]
    assert "EvalPython" not in physical_plan(formatted_df)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_arbitrary_text_and_roles_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "text",
        "\n",
        "<turn>",
        "</turn>\n",
        "<text>",
        "$1",
        "😷",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_turn():
        role = rng.choice(["user", "assistant", "assistant", None, make_text()])
        return (
            rng.choice([None, *range(-2, 9)]),
            role,
            rng.choice([None, make_text(), make_text()]),
        )

    rows = [(rng.choice([None, *range(150)]), *make_turn()) for _ in range(1500)]
    rows += [*rows[:50], (999, 0, "assistant", generate_text(40_000))]
    turns_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    audit_df = audit_conversations(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    )
    assert_rows_equal(audit_df.drop("formatted_chars"), expected_digests(rows))


def test_splits_long_conversation_across_rows(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(5000)
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert_rows_equal(
        formatted_df.select("part", "n_parts"), [(part, 5) for part in range(5)]
    )
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_preserves_role_blocks_across_parts(spark):
    roles = ["user"] * 3 + ["assistant"] * 7 + [None] * 3 + ["user"] * 2
    rows = [(1, turn, role, str(turn)) for turn, role in enumerate(roles)]
    rows += [(None, 0, "assistant", "again")] * 7
    turns_df = spark.createDataFrame(rows, SCHEMA)
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, turns_per_part=3)
    reassembled = defaultdict(str)
    for row in sorted(split_df.collect(), key=lambda row: row.part):
        reassembled[row.conv_id] += row.formatted
    assert reassembled == {row.conv_id: row.formatted for row in unsplit_df.collect()}
    assert_rows_equal(audit_conversations(split_df), audit_conversations(unsplit_df))


def test_part_size_is_bounded_for_duplicate_null_and_sparse_turn_numbers(spark):
    rows = [(1, 7, "user", str(i)) for i in range(250)]
    rows += [(None, None, "assistant", "again")] * 247 + [
        (None, 0, "user", "first")
    ] * 3
    rows += [(3, 10**9 * turn, "user", "far apart") for turn in range(100)]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), turns_per_part=100
    )
    parts_df = formatted_df.select(
        "conv_id", "part", "n_parts", parse_turns(formatted_df.formatted)
    )
    expected = [
        (conv_id, part, 3, n)
        for conv_id in (1, None)
        for part, n in enumerate((100, 100, 50))
    ]
    part_sizes = [(*metadata, len(turns)) for *metadata, turns in parts_df.collect()]
    assert_rows_equal(part_sizes, [*expected, (3, 0, 1, 100)])
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
