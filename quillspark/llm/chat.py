"""Chat transcripts as training text, with a mask of the parts that a model learns to write."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    ``opening`` has the string before the texts of each role; other roles are written out between
    the two strings of ``other``. ``closing`` ends each turn. ``learned`` has the roles whose texts
    a model learns. ``turns`` is a state machine: it maps a state and a role to the next state; a
    conversation is in order if it goes from "start" to one of ``final``. No control string may
    begin another one, and the end of ``closing`` may not be its beginning.
    """

    opening: dict[str, str]
    other: tuple[str, str]
    closing: str
    learned: frozenset[str]
    turns: dict[tuple[str, str], str]
    final: frozenset[str]

    @property
    def controls(self) -> list[str]:
        return [*self.opening.values(), *self.other, self.closing]


INSTRUCTION = Template(
    opening={"system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"},
    other=("<<ROLE>>", "<</ROLE>>"),
    closing="</s>",
    learned=frozenset({"assistant"}),
    turns={("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
           ("asked", "assistant"): "answered", ("answered", "user"): "asked"},
    final=frozenset({"answered"}),
)


def _split_control(template: Template, escapes: str) -> str:
    """Pattern of a control string's first character and the escapes after it."""
    first = "".join(sorted({re.escape(c[0]) for c in template.controls}))
    rest = "|".join(re.escape(c[1:]) for c in template.controls)
    return rf"([{first}]){escapes}(\\*)(?={rest})"


def escape(text: Column, template: Template) -> Column:
    """``text`` with a backslash more behind the first character of each control string, however
    many it has there, so that no control string is left and ``unescape`` gives the text back."""
    return F.regexp_replace(text, _split_control(template, ""), r"$1\\$2")


def unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, _split_control(template, r"\\"), "$1$2")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, segments (text, loss) and in_order.

    The segments' texts, one after the other, are the training text; loss marks those that the
    model learns, each the escaped text of one turn. Turns follow ``turn_col``, ties role and text.
    Null roles and texts are empty; repeated rows are turns of their own; null ids are one
    conversation. Conversations out of order are formatted as well, with in_order false. A
    conversation's turns come together in one row, so each must fit into a task's memory.
    """
    ordered = (turns.groupBy(F.col(id_col).alias("_id"))
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col(turn_col).alias("turn"),
                   F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                   F.coalesce(F.col(text_col), F.lit("")).alias("text")))).alias("_turns")))
    openings = F.create_map(*[F.lit(x) for pair in template.opening.items() for x in pair])
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.turns.items()
                           for x in (f"{state} {role}", after)])

    def segments(turn: Column) -> Column:
        role = turn["role"]
        opening = F.coalesce(F.try_element_at(openings, role), F.concat(
            F.lit(template.other[0]), escape(role, template), F.lit(template.other[1])))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"], template).alias("text"),
                     role.isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    state = F.aggregate(
        "_turns", F.lit("start"),
        lambda s, turn: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(" "), turn["role"])),
                                   F.lit("")))
    return ordered.select(F.col("_id").alias(id_col),
                          F.flatten(F.transform("_turns", segments)).alias("segments"),
                          state.isin(*template.final).alias("in_order"))


def training_text(segments: Column | str) -> Column:
    """The text of a conversation's segments."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str, template: Template = INSTRUCTION) -> Column:
    """The texts that a model learns, unescaped, with nothing between them."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: Template = INSTRUCTION) -> Column:
    """The turns (role, text) that a training text was made from."""
    named = "|".join(map(re.escape, template.opening.values()))
    before, after = map(re.escape, template.other)
    opening = rf"({named}|{before}(?s:.*?){after})"
    roles = F.create_map(*[F.lit(x) for role, o in template.opening.items() for x in (o, role)])

    def turn(written: Column) -> Column:
        head = F.regexp_extract(written, "^" + opening, 1)
        role = head.substr(F.lit(len(template.other[0]) + 1),
                           F.length(head) - sum(map(len, template.other)))
        body = written.substr(F.length(head) + 1,
                              F.length(written) - F.length(head) - len(template.closing))
        return F.struct(F.coalesce(F.try_element_at(roles, head), unescape(role, template)).alias("role"),
                        unescape(body, template).alias("text"))

    whole = F.regexp_extract_all(text, F.lit(f"{opening}(?s:.*?){re.escape(template.closing)}"), F.lit(0))
    return F.transform(whole, turn)


def transcript_digests(conversations: DataFrame, template: Template = INSTRUCTION,
                       id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from their training texts: turns and their
    digest, length and digest of the learned texts, and the length of the whole text."""
    written = conversations.withColumns({"_text": training_text("segments"),
                                         "_learned": learned_text("segments", template)})
    turns = written.withColumn("_read", read_turns(F.col("_text"), template))
    flat = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    return turns.select(id_col, F.size("_read").cast("long").alias("n_turns"),
                        F.sha2(flat, 256).alias("turns_sha256"),
                        F.length("_learned").cast("long").alias("loss_chars"),
                        F.sha2("_learned", 256).alias("loss_sha256"),
                        F.length("_text").cast("long").alias("formatted_chars"), "in_order")
