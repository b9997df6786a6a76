"""Formatting of conversations by exact round trips. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from starweave.llm.chat_format import chat_digests, escape, format_chats, instruction_template, locate_turns, read_chats

rng = random.Random(7)
SIGNS = ["[INST]", "[/INST]", "[SYS]", "[ROLE]", "[/ROLE] ", "<s>", "</s>", "\\", "[", "]", "<", "/s>", "/INST]", " ", "é", "😀", "ok"]
TURNS = "conv_id long, turn int, role string, text string, start string"


def _text():
    return "".join(rng.choices(SIGNS, k=rng.randrange(9)))


@pytest.fixture(scope="module")
def chats():
    made = {n: [(rng.choice(["system", "user", "assistant", "assistant", "tool", "[/ROLE] x", ""]), _text())
                for _ in range(rng.choice([1, 2, 5, 80]))] for n in range(300)}
    made[-7] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    return made


@pytest.fixture(scope="module")
def rows(spark, chats):
    rows = [(c, i, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], TURNS).repartition(5)


def test_texts_hold_no_control_strings():
    for _ in range(2000):
        text = escape(_text())
        assert not any(s in text for s in ("[INST]", "[/INST]", "[SYS]", "[ROLE]", "[/ROLE]", "<s>", "</s>"))


def test_every_turn_is_read_back(rows, chats):
    got = {r["conv_id"]: r for r in read_chats(format_chats(rows)).collect()}
    assert got.keys() == chats.keys()
    for conv_id, turns in chats.items():
        assert [tuple(t) for t in got[conv_id]["turns"]] == turns
        assert got[conv_id]["learnt"] == [t for r, t in turns if r == "assistant"]
        assert got[conv_id]["text"] == instruction_template(turns)


def test_digests(rows, chats):
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_digests(rows).collect()}
    for conv_id, turns in chats.items():
        said, learnt = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        assert got[conv_id] == (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                                hashlib.sha256(learnt.encode()).hexdigest(), len(instruction_template(turns)))


def test_repeated_and_unnumbered_turns_stay(spark):
    rows = [(1, 2, "user", "b", ""), (1, 2, "user", "a", ""), (1, 2, "user", "a", ""), (1, None, "system", "first", "")]
    (chat,) = read_chats(format_chats(spark.createDataFrame(rows, TURNS))).collect()
    assert [t["text"] for t in chat["turns"]] == ["first", "a", "a", "b"]
    assert format_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_rewritten_history_is_found():
    def only_last_thoughts(turns):  # shows what an answer was thinking only while it is the last turn
        return "".join(f"{r}:{t if i == len(turns) - 1 else t.split('|')[-1]};" for i, (r, t) in enumerate(turns))
    turns = [("user", "hi"), ("assistant", "hm|hello"), ("user", "bye"), ("assistant", "bye")]
    assert locate_turns(turns, only_last_thoughts) == ("user:hi;assistant:hello;user:bye;assistant:bye;", [], 2)


def test_long_chats_are_whole_for_templates_that_look_far_back():
    def numbered(turns):  # a turn's text depends on all turns before it
        return "".join(f"{i} {r} {t}\n" for i, (r, t) in enumerate(turns))
    turns = [("assistant", f"text {n}") for n in range(100)]
    text, places, rewritten = locate_turns(turns, numbered, context=4)
    assert text == numbered(turns) and rewritten is None
    assert [text[p[2]:p[3]] for p in places] == [t for _, t in turns]
    assert "".join(text[p[0]:p[1]] for p in places) == text
