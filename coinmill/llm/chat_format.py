"""Format conversations as training text, with a loss flag for every piece of it.

A template names, for each role, what opens and closes a turn and whether the model
learns from the turn's text.  A finite-state machine over roles checks the order of
turns.  Control strings inside texts get a backslash after their first character, one
more than they had, so a formatted conversation can be read back exactly.

Everything here is DataFrame expressions, evaluated where the data lies.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    opens: str
    closes: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which role may follow which.

    Openings begin and closings end with a control string, except that one role may have
    an empty opening.  A role without an entry is written out between ``names``, with
    its text up to the closing of ``other``.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("", "</s>", learned=True),
    })
    names: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    other: str = "[/TURN]"
    reserved: tuple[str, ...] = ("<s>",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})

    def controls(self) -> list[str]:
        """All control strings; each has its first character nowhere else."""
        written = [t.opens.strip() for t in self.turns.values()] + [
            t.closes.strip() for t in self.turns.values()]
        return sorted({c for c in (*written, *self.names, self.other, *self.reserved) if c})

    def _inside(self, backslashes: str) -> str:
        by_first = {c[0]: "|".join(re.escape(x[1:]) for x in self.controls() if x[0] == c[0])
                    for c in self.controls()}
        return "|".join(f"(?<={re.escape(first)}){backslashes}(?=\\\\*(?:{rest}))"
                        for first, rest in by_first.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, segments, formatted, first_bad_turn``: one row for each conversation.

    ``rows`` has a message in each row, with ``conv_id, turn, role, text``.  Messages go
    by ``turn``, equal turns by role and text; null texts and roles count as empty, and
    repeated rows are repeated messages.  ``segments`` has the pieces of ``formatted`` in
    order with their ``loss`` flag.  ``first_bad_turn`` is the position, from 0, of the
    first message whose role may not stand there, else null; such conversations are
    formatted all the same.
    """
    messages = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("messages"))

    def segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def pieces(m: Column) -> Column:
        text = template.escape(m["text"])
        written = F.array(
            segment(F.concat(F.lit(template.names[0]), template.escape(m["role"]),
                             F.lit(template.names[1])), False),
            segment(text, False), segment(F.lit(template.other), False))
        for role, turn in template.turns.items():
            written = F.when(m["role"] == role, F.array(
                segment(F.lit(turn.opens), False), segment(text, turn.learned),
                segment(F.lit(turn.closes), False))).otherwise(written)
        return written

    allowed = [f"{before}\n{role}" for before, roles in template.follows.items() for role in roles]
    checked = F.aggregate(
        "messages",
        F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad")),
        lambda s, m: F.struct(
            m["role"].alias("role"), (s["at"] + 1).alias("at"),
            F.coalesce(s["bad"], F.when(~F.concat_ws("\n", s["role"], m["role"]).isin(allowed),
                                        s["at"])).alias("bad")))
    return messages.select(
        "conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"),
        checked["bad"].alias("first_bad_turn")).select(
        "conv_id", "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "first_bad_turn")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The messages of a formatted conversation: an array of ``role, text`` structs."""
    closings = [*(t.closes for t in template.turns.values()), template.other]
    parts = F.filter(F.split(formatted, "|".join(f"(?<={re.escape(c)})" for c in closings)),
                     lambda p: p != "")

    def turn(part: Column) -> Column:
        def message(role: Column, start: Column, closes: str) -> Column:
            text = F.substring(part, start + 1, F.length(part) - start - len(closes))
            return F.struct(role.alias("role"), template.unescape(text).alias("text"))

        begin, end = template.names
        name = F.substring_index(F.substring(part, F.lit(len(begin) + 1), F.length(part)), end, 1)
        read = F.when(part.startswith(begin), message(
            template.unescape(name), F.length(name) + len(begin) + len(end), template.other))
        unopened = None
        for role, t in template.turns.items():
            found = message(F.lit(role), F.lit(len(t.opens)), t.closes)
            if t.opens:
                read = read.when(part.startswith(t.opens), found)
            else:
                unopened = found
        return read if unopened is None else read.otherwise(unopened)

    return F.transform(parts, turn)


def conversations_report(formatted: DataFrame,
                         template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of the messages and of the learned text, read back from the output."""
    learned = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"),
        learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "first_bad_turn")
