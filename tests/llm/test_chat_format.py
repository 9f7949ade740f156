"""Formatted conversations are read back exactly.  All messages are made up for the test."""

from __future__ import annotations

import hashlib
import random

from coinmill.llm.chat_format import conversations_report, format_conversations

BITS = ["[", "]", "<", ">", "/", "\\", "s", "INST", "SYS", "ROLE", "TURN", " ", "\n", "é", "</s>",
        "[INST] ", " [/INST]", "[/TURN]", "[ROLE]", "[/ROLE]", "<s>", "[\\/INST]", "$1"]


def test_messages_and_learned_text_come_back(spark):
    rng = random.Random(5)
    talks, rows = {}, []
    for conv in range(400):
        roles = [rng.choice(["user", "assistant", "system", "tool", "[/ROLE]", None])
                 for _ in range(rng.randrange(1, 6))]
        talks[conv] = [(role, "".join(rng.choices(BITS, k=rng.randrange(9)))) for role in roles]
        rows += [(conv, i, r, t or None, "x") for i, (r, t) in enumerate(talks[conv])]
    talks[400] = [("user", "x" * 300_000), ("assistant", "</s>" * 9_000)]
    rows += [(400, i, r, t, "x") for i, (r, t) in enumerate(talks[400])]
    rng.shuffle(rows)
    frame = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, segments string")
    got = {r["conv_id"]: r for r in conversations_report(format_conversations(frame)).collect()}
    assert len(got) == len(talks)
    for conv, talk in talks.items():
        said = "".join(f"{r or ''}\n{t}\n" for r, t in talk)
        learned = "".join(t for r, t in talk if r == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(talk), talk
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest(), talk
        assert row["loss_chars"] == len(learned)
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_order_of_roles_and_text(spark):
    def rows(conv, *roles):
        return [(conv, i, r, r[:1]) for i, r in enumerate(roles)]

    frame = spark.createDataFrame(
        rows(1, "system", "user", "assistant") + rows(2, "assistant", "user")
        + rows(3, "user", "assistant", "user", "user") + [(None, None, "user", "no id")],
        "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in format_conversations(frame).collect()}
    assert got[1]["formatted"] == "[SYS] s [/SYS][INST] u [/INST]a</s>"
    assert [s["text"] for s in got[1]["segments"] if s["loss"]] == ["a"]
    assert {c: r["first_bad_turn"] for c, r in got.items()} == {1: None, 2: 0, 3: 3, None: None}
    assert format_conversations(frame.limit(0)).count() == 0
