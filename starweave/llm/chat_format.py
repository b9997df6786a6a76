"""Conversations as training text, with the place of every turn.

The chat template is a black box: a function from a list of turns to text. Each
conversation is rendered turn by turn, and what an output has beyond the one
before it is the new turn's span. If an output doesn't begin with the one before
it, the template has rewritten the history, and the conversation is marked. The
text to learn from is found in the same way, by rendering an answer a second
time with a single sign in its place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]

# Turns before a new one that are rendered with it. Longer conversations are
# joined from such pieces and compared with one rendering of the whole.
CONTEXT = 32
_PROBE = "\ue000"

# What opens and closes the text of a turn. Other roles are named in brackets.
OPENING = {"system": "<s>[SYS] ", "user": "<s>[INST] ", "assistant": " "}
CLOSING = {"system": " [/SYS]", "user": " [/INST]", "assistant": " </s>"}
NAME_OPENING, NAME_CLOSING, OTHER_CLOSING = "<s>[ROLE]", "[/ROLE] ", " </s>"
# A control string in a text gets a backslash after its bracket, or one more if it has some.
_CONTROL = r"(?=/?(?:s>|(?:SYS|INST|ROLE)\]))"
_TO_ESCAPE = re.compile(rf"([<\[]\\*){_CONTROL}")
_ESCAPED = rf"([<\[]\\*)\\{_CONTROL}"


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def instruction_template(turns: list[Turn]) -> str:
    """Turns between instruction marks, with such marks escaped inside texts."""
    parts = []
    for role, text in turns:
        if role in OPENING:
            parts += OPENING[role], escape(text), CLOSING[role]
        else:
            parts += NAME_OPENING, escape(role), NAME_CLOSING, escape(text), OTHER_CLOSING
    return "".join(parts)


def locate_turns(turns: list[Turn], template: Template, learn: str = "assistant",
                 context: int = CONTEXT) -> tuple[str, list[tuple], int | None]:
    """The rendered conversation, (start, end, learn_start, learn_end) of each
    turn, and the first turn that changed the text before it, if one did.

    With such a turn there are no places: what was found before doesn't hold.
    """
    places, parts, length, before = [], [], 0, ""
    for number, (role, _) in enumerate(turns):
        recent = turns[max(0, number - context):number]
        if number > context:
            before = template(recent)
        now = template([*recent, turns[number]])
        if not now.startswith(before):
            return template(turns), [], number
        part = now[len(before):]
        inner = (None, None)
        if role == learn:
            opening, sign, closing = template([*recent, (role, _PROBE)])[len(before):].partition(_PROBE)
            if sign:
                inner = length + len(opening), length + len(part) - len(closing)
        places.append((length, length + len(part), *inner))
        parts.append(part)
        length += len(part)
        before = now
    text = "".join(parts)
    if len(turns) > context + 1 and template(turns) != text:
        return locate_turns(turns, template, learn, len(turns))
    return text, places, None


def _format(template: Template, learn: str) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def table(done: list[tuple]) -> pa.RecordBatch:
        place = pa.struct([(c, pa.int32()) for c in ("start", "end", "learn_start", "learn_end")])
        ids, texts, places, rewritten = zip(*done)
        named = [[dict(zip(("start", "end", "learn_start", "learn_end"), p)) for p in turns] for turns in places]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(named, pa.list_(place)),
             pa.array(rewritten, pa.int32())], ["conv_id", "text", "turns", "rewritten_by"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, turns in groupby(rows(batches), key=lambda r: r[0]):
            done.append((conv_id, *locate_turns([(r or "", t or "") for _, r, t in turns], template, learn)))
            size += len(done[-1][1])
            if size > 1 << 22:
                yield table(done)
                done, size = [], 0
        if done:
            yield table(done)
    return run


def format_chats(turns: DataFrame, template: Template = instruction_template,
                 learn: str = "assistant") -> DataFrame:
    """Each conversation as one text, with the places of its turns.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, text, turns
    (start and end of each turn in characters; learn_start and learn_end of the
    text to learn from, for turns of the role ``learn``) and rewritten_by: null,
    or the number, from 0, of the first turn with which ``template`` changed the
    text before it; turns is then empty.

    Turns go by number, a missing number first; equal ones, repeated rows
    included, all stay and go by role, then text. A null role or text counts as
    empty. Rows without a conv_id belong to no conversation and are left out;
    other columns are ignored; an empty table gives no rows. A conversation is
    one example to train on, so it is formatted in one task however long it is.
    """
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    schema = ("conv_id long, text string, turns array<struct<start:int,end:int,learn_start:int,learn_end:int>>, "
              "rewritten_by int")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format(template, learn), schema))


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _between(start: Column, end: Column) -> Column:
    return F.substr(F.col("text"), start + 1, end - start)


def _read_turn(place: Column) -> Column:
    """Role and text of a turn of the instruction template, from its span alone."""
    span = _between(place.start, place.end)

    def inside(opening: Column, closing: str) -> Column:
        return F.substr(span, opening + 1, F.length(span) - opening - len(closing))
    name_end = F.instr(span, NAME_CLOSING)
    name = F.substr(span, F.lit(len(NAME_OPENING) + 1), name_end - len(NAME_OPENING) - 1)
    turn = F.struct(_unescaped(name).alias("role"),
                    _unescaped(inside(name_end + len(NAME_CLOSING) - 1, OTHER_CLOSING)).alias("text"))
    for role, opening in OPENING.items():
        turn = F.when(span.startswith(opening), F.struct(
            F.lit(role).alias("role"), _unescaped(inside(F.lit(len(opening)), CLOSING[role])).alias("text"))).otherwise(turn)
    return turn


def read_chats(formatted: DataFrame) -> DataFrame:
    """Turns (role and text) and texts to learn from, read back from the output
    of the instruction template."""
    learnt = F.filter("turns", lambda p: p.learn_start.isNotNull())
    return formatted.select(
        "conv_id", "text", F.transform("turns", _read_turn).alias("turns"),
        F.transform(learnt, lambda p: _unescaped(_between(p.learn_start, p.learn_end))).alias("learnt"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the text to learn from, as read back from the formatted text."""
    learnt = F.array_join("learnt", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
