"""Chat training examples by prefix-target expansion.

Each assistant turn becomes an example of its own: all turns before it are context, only the
reply is trainable. A conversation that does not end with a reply also gives one example of all
its turns with nothing to train on, so no turn is lost.

A turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Control
strings inside texts get a backslash behind their first sign (``<|`` becomes ``<\\|``); strings that
already look so get one more, which makes the change reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Beginnings of the control strings of common chat templates, this one's included.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Break up control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def write_role(role: Column) -> Column:
    """A role takes one line: backslashes and line feeds in it are written as two signs."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def expand(turns: DataFrame, trainable: str = "assistant", id_col: str = "conv_id") -> DataFrame:
    """Training examples of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the id, ``target`` (the position of the last turn in the example, from 0), ``complete``
    (the example holds all turns), ``formatted`` text, and the trainable span in it:
    ``loss_start`` and ``loss_length`` in code points, length 0 where there is nothing to train on.
    Turns go by number, equal numbers by role and text; repeated rows stay repeated turns. Rows
    with a null id form one conversation. A reply with null or empty text has an empty span.
    """
    body = F.concat(F.lit(START), write_role(F.col("role")), F.lit("\n"))
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), body.alias("opening"), escape(F.col("text")).alias("content"))
    whole = turns.select(F.col(id_col), one.alias("one")).groupBy(id_col).agg(F.sort_array(F.collect_list("one")).alias("turns"))
    last = F.size("turns") - 1
    wanted = F.filter(F.sequence(F.lit(0), last), lambda k: (F.col("turns")[k]["role"] == trainable) | (k == last))
    each = whole.select(id_col, "turns", F.explode(wanted).alias("target"), (F.size("turns") - 1).alias("last"))
    target = F.col("turns")[F.col("target")]
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("target")), lambda t: F.concat(t["opening"], t["content"], F.lit(END))), "")
    return each.select(
        id_col,
        "target",
        (F.col("target") == F.col("last")).alias("complete"),
        F.concat(before, target["opening"], target["content"], F.lit(END)).alias("formatted"),
        (F.length(before) + F.length(target["opening"])).alias("loss_start"),
        F.when(target["role"] == trainable, F.length(target["content"])).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    inner = lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    return F.transform(parts, lambda p: F.struct(read_role(F.substring_index(inner(p), "\n", 1)).alias("role"), unescape(F.substring(inner(p), F.locate("\n", inner(p)) + 1, F.length(p))).alias("text")))


def read_loss(formatted: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example."""
    return unescape(F.substring(formatted, start + 1, length))


def summarize(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from the formatted texts."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    rows = examples.select(
        id_col,
        F.when(F.col("complete"), F.struct(F.size(turns).cast("long").alias("n"), F.sha2(F.array_join(turns, ""), 256).alias("digest"))).alias("whole"),
        F.struct("target", read_loss(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text")).alias("loss"),
        F.length("formatted").cast("long").alias("n_chars"),
    )
    found = rows.groupBy(id_col).agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("loss")).alias("loss"), F.sum("n_chars").alias("formatted_chars"))
    loss = F.array_join("loss.text", "")
    return found.select(id_col, F.col("whole.n").alias("n_turns"), F.col("whole.digest").alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
