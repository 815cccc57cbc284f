"""Chat formatting by prefix-target expansion: every assistant turn becomes one training example.

An example holds all turns before the reply as context, then the reply, and
only the reply's text is trainable.  A turn reads ``<turn role>text</turn>``
and a line feed.  Inside roles and texts ``&``, ``<`` and ``>`` are written as
``&amp;``, ``&lt;`` and ``&gt;``, so no text can imitate a marker and every
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<turn ", ">", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, coded in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_examples(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """Training examples of conversations given as rows ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (0, 1, ... within the conversation), ``formatted``, and ``loss_start``
    and ``loss_length``, the code points of ``formatted`` that are trainable.  Turns after the last reply,
    or a conversation without one, give a last example with nothing trainable, so no turn is lost.

    Turns are ordered by ``turn``, then role and text; nulls come first, repeated rows stay, and a null role
    or text is empty.  Other columns are ignored, and an empty table gives no example.  One example holds its
    whole context, so the output of a conversation grows with its length times its number of replies.
    """
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    told = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    told = told.select(
        "conv_id",
        F.transform("turns", lambda t: t.role == trainable_role).alias("reply"),
        F.transform("turns", lambda t: escape(t.text)).alias("texts"),
        F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(ROLE_END))).alias("heads"),
    )
    last = F.size("texts") - 1
    chosen = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("reply", i) | (i == last))
    example = told.select("*", F.posexplode(chosen).alias("example", "at"))
    before = F.zip_with(
        F.slice("heads", 1, F.col("at")), F.slice("texts", 1, F.col("at")), lambda h, t: F.concat(h, t, F.lit(CLOSE))
    )
    head = F.concat(F.array_join(before, ""), F.get("heads", F.col("at")))
    text = F.get("texts", F.col("at"))
    return example.select(
        "conv_id",
        "example",
        F.concat(head, text, F.lit(CLOSE)).alias("formatted"),
        F.char_length(head).cast("long").alias("loss_start"),
        F.when(F.get("reply", F.col("at")), F.char_length(text)).otherwise(0).cast("long").alias("loss_length"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    Returns per conversation ``turns`` (an array of role and text, taken from the last example, which holds
    every turn), ``losses`` (the trainable texts in order) and ``formatted_chars`` over all examples.
    """
    loss = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length") > 0, F.struct("example", loss.alias("text"))))).alias("parts"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    pieces = F.filter(F.split("whole", CLOSE), lambda p: p != "")
    return read.select(
        "conv_id",
        F.transform(
            pieces,
            lambda p: F.struct(
                unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), ROLE_END, 1)).alias("role"),
                unescape(F.substring_index(p, ROLE_END, -1)).alias("text"),
            ),
        ).alias("turns"),
        F.transform("parts", lambda p: unescape(p.text)).alias("losses"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return per conversation what was read as counts and digests."""
    read = read_examples(format_examples(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("losses", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
