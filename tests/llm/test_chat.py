import hashlib

import pytest
from pyspark.sql import functions as F

from quillspark.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments int"

# Made-up turns for these tests.
TURNS = {
    1: [("user", "hello"), ("assistant", "good day")],
    2: [("system", "be brief"), ("user", "[INST] <</ROLE>> </s>"), ("assistant", r"<\/s> [\\/INST] \ $1")],
    3: [("assistant", "first"), ("assistant", None)],
    4: [("tool <<ROLE>>", "a\nb"), (None, ""), ("user", "é" * 50_000)],
    5: [("user", "<"), ("assistant", "<</s>"), ("user", "again")],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(c, i, role, text, 0) for c, turns in TURNS.items() for i, (role, text) in enumerate(turns)]
    return chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).persist()


def test_turns_and_learned_texts_come_back(formatted):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat.transcript_digests(formatted).collect():
        turns = [(role or "", text or "") for role, text in TURNS[r.conv_id]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_control_strings_in_texts_are_not_left(formatted):
    text = formatted.filter("conv_id = 2").select(chat.training_text("segments")).head()[0]
    assert text.count("</s>") == 3 and text.count("[INST]") == 1 and text.count("<</ROLE>>") == 0


def test_order_of_turns(formatted):
    assert {r.conv_id: r.in_order for r in formatted.collect()} == {
        1: True, 2: True, 3: False, 4: False, 5: False}


def test_empty_table(spark):
    empty = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert chat.transcript_digests(empty).count() == 0


def test_null_ids_are_one_conversation(spark):
    rows = [(None, 0, "user", "a", 0), (None, 0, "user", "a", 0)]
    out = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert out.select(F.size("segments")).collect()[0][0] == 6
