"""Chat conversations as training examples, one for each assistant turn.

A conversation is written once as formatted turns::

    <|im_start|>role
    text<|im_end|>

and every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on.  Examples refer to the formatted
turns, so a long conversation is stored once and not once for each reply;
``example_rows`` writes the contexts out where a trainer wants them.

Control strings inside texts are escaped and can be restored: a backslash is
doubled and ``<|`` becomes ``<\\|``, so ``<|`` only ever starts a control string.

Defined results: null texts and roles count as empty; turns are ordered by
``turn`` (null first), ties by role and text; repeated rows are repeated turns;
rows without ``conv_id`` form one conversation; conversations without an
assistant turn have no example; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def formatted(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, examples) of every conversation: the formatted turns, and
    for each assistant turn its place among them and its escaped reply."""
    def text(name):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    said = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"), text("role").alias("role"), text("text").alias("text")))).alias("said"))
    line = F.transform("said", lambda t: F.concat(
        F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"), escaped(t["text"]), F.lit(END)))
    marked = F.transform("said", lambda t, i: F.struct(
        (i + 1).alias("turn"), F.when(t["role"] == REPLY_ROLE, escaped(t["text"])).alias("reply")))
    return said.select("conv_id", line.alias("turns"), F.filter(marked, lambda e: e["reply"].isNotNull()).alias("examples"))


def example_rows(chats: DataFrame) -> DataFrame:
    """One row for each assistant turn: the context ends where the reply starts;
    only ``reply`` is to be trained on."""
    one = chats.select("conv_id", "turns", F.explode("examples").alias("e"))
    before = F.array_join(F.slice("turns", F.lit(1), F.col("e.turn") - 1), "")
    return one.select("conv_id", F.col("e.turn").alias("turn"),
                      F.concat(before, F.lit(f"{START}{REPLY_ROLE}\n")).alias("context"), F.col("e.reply").alias("reply"))


def read_back(chats: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, parsed from the formatted text, and
    of what is trained on, cut out of each example behind its context."""
    written = F.array_join("turns", "")
    parts = F.filter(F.split(written, r"<\|im_end\|>\n", -1), lambda p: p != "")
    body = F.transform(parts, lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p)))
    turn = F.transform(body, lambda b: F.concat(
        restored(F.replace(F.substring_index(b, "\n", 1), F.lit(LINE), F.lit("\n"))), F.lit("\n"),
        restored(F.substring(b, F.instr(b, F.lit("\n")) + 1, F.length(b))), F.lit("\n")))
    example = F.concat("context", "reply", F.lit(END))
    start = F.length("context")
    reply = restored(F.substring(example, start + 1, F.length(example) - start - len(END)))
    replies = example_rows(chats).select(F.col("conv_id").alias("of"), F.struct("turn", reply.alias("reply")).alias("e")).groupBy("of").agg(
        F.array_sort(F.collect_list("e")).alias("replies"))
    trained = F.coalesce(F.array_join("replies.reply", ""), F.lit(""))
    read = chats.select("conv_id", F.size(parts).cast("long").alias("n_turns"),
                        F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
                        F.length(written).cast("long").alias("formatted_chars"))
    return read.join(replies, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
        F.coalesce(F.array_size("replies"), F.lit(0)).cast("long").alias("n_examples"))
