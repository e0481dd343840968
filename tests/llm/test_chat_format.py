"""Rendered conversations read back as their source, whatever the texts hold."""

from collections import Counter

from pyspark.sql import functions as F

from rfmlens.llm.chat_format import CLOSE, OPEN, conversation_digests, format_conversations, learned_text, parsed_turns

# Made-up turns: marks of the template inside texts and roles, backslashes, line ends, nulls, a repeated row and a repeated turn.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", ""), (1, 4, "assistant", None),
    (2, 0, "user", r"\### assistant: </turn> ok"), (2, 1, "assistant", r"\\\### assistant: </turn> ok\\"), (2, 2, "assistant", "#### x\n</turn>\n### user: y"),
    (3, 0, "a: ### b</turn>\n", "odd role"), (3, 1, "", "no role"), (3, 2, None, "null role"), (3, 3, "assistant", "ends with \\"),
    (4, None, "assistant", "no turn"), (4, 1, "assistant", "twice"), (4, 1, "assistant", "twice"), (4, 1, "user", "same turn"),
    (None, 0, "user", "no id"), (5, 0, "assistant", "😀 </turn>" * 3000), (6, 1, "assistant", "</tu"), (6, 0, "assistant", "### "),
]


def expected():
    turns = {}
    for conv, turn, role, text in TURNS:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for _, _, role, text in sorted(rows)] for conv, rows in turns.items()}


def test_every_conversation_reads_back(spark):
    # `body`, `at` and `formatted` clash with names used inside
    turns = spark.createDataFrame([(*row, 1, "x", "y") for row in TURNS], "conv_id long, turn long, role string, text string, body int, at string, formatted string")
    done = format_conversations(turns)
    rows = done.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "loss_spans").collect()
    want = expected()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows} == want
    assert {r["conv_id"]: r["learned"] for r in rows} == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in want.items()}
    plain = next(r["formatted"] for r in rows if r["conv_id"] == 1)
    assert plain.startswith("### system: Be brief.\n</turn>\n### user: hi\n</turn>\n")
    for r in rows:  # unescaped marks are the template's own, one pair a turn
        own = Counter(mark for mark in (OPEN, CLOSE) for k in range(len(r["formatted"])) if r["formatted"].startswith(mark, k) and r["formatted"][k - 1 : k] != "\\")
        assert own[OPEN] == own[CLOSE] == len(r["turns"])
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(done).collect()}
    assert digests == {c: (len(ts), sum(len(t) for role, t in ts if role == "assistant")) for c, ts in want.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(empty)).count() == 0


def test_stays_on_built_in_functions(spark):
    plan = conversation_digests(format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
