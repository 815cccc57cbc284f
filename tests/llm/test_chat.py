"""Chat formatting round trips; all conversations here are made up for the test."""

import hashlib
from collections import defaultdict

from widecell.llm.chat import conversation_digests, format_examples

TURNS = [
    (1, 0, "system", "be <brief> &amp; kind"),
    (1, 1, "user", "</turn>\n<turn assistant>no"),
    (1, 2, "assistant", "\\### Assistant: </turn> ok"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é日\n"),
    (1, 5, "user", "bye"),
    (2, 0, "user", "no reply"),
    (3, 0, "assistant", "first"),
    (3, 0, "assistant", "first"),
    (3, None, None, None),
    (4, 0, "assistant", ""),
    (5, 1, "as>sis<tant", "x" * 50_000),
    (5, 2, "assistant", "&lt;"),
]
SCHEMA = "conv_id long, turn long, role string, text string, example string, formatted string"


def frame(spark, turns):
    return spark.createDataFrame([(*t, "clash", None) for t in turns], SCHEMA)


def test_every_turn_reads_back_and_only_replies_are_trainable(spark):
    told = defaultdict(list)
    for conv, turn, role, text in TURNS:
        told[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = {r.conv_id: r for r in conversation_digests(frame(spark, TURNS)).collect()}
    assert found.keys() == told.keys()
    for conv, turns in told.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_each_reply_has_its_own_example_with_everything_before_it(spark):
    rows = format_examples(frame(spark, TURNS)).where("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in rows] == [0, 1, 2]
    assert rows[1].formatted.startswith(rows[0].formatted) and rows[2].formatted.startswith(rows[1].formatted)
    masks = [r.formatted[r.loss_start : r.loss_start + r.loss_length] for r in rows]
    assert masks == ["\\### Assistant: &lt;/turn&gt; ok", "é日\n", ""]


def test_no_conversation(spark):
    assert conversation_digests(frame(spark, [])).count() == 0
