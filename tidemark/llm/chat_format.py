"""Chat examples for fine-tuning: one for each assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Inside roles
and texts, ``<|`` gets a backslash between its two characters (and one more if it has some
already), so no text can end its turn or begin another one, and reading back is exact. Only the
text of the last assistant turn is trainable. Turns after the last assistant turn follow in an
example without a trainable part, so no turn is lost.

NULL roles and texts are empty. Turns are ordered by number, NULL first, then role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
CLOSE = END + "\n"


def escape(text: Column) -> Column:
    """Make control strings plain text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, n_turns, text, loss_start, loss_chars`` from rows (conv_id, turn, role, text).

    The trainable part of ``text`` are the ``loss_chars`` code points from ``loss_start``, from 1.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    turns = turns.withColumn("body", escape(F.col("said")))
    header = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", LINE.replace("|", r"|")), F.lit("\n"))
    turns = turns.withColumn("written", F.concat(header, "body", F.lit(CLOSE)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    turns = turns.withColumns({"example": F.row_number().over(order), "end": F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "end", F.length("body").alias("chars"), (F.col("role") == "assistant").alias("reply"), "written"))).alias("turns"))
    whole = whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("all"), F.size("turns").alias("count"), F.transform("turns", lambda t: t.dropFields("written")).alias("turns"))
    one = whole.select("conv_id", "all", F.explode(F.filter("turns", lambda t: t["reply"] | (t["example"] == F.col("count")))).alias("t"))
    length = F.when(F.col("t.reply"), F.col("t.chars")).otherwise(0)
    return one.select("conv_id", "t.example", F.substring("all", F.lit(1), F.col("t.end").cast("int")).alias("text"), (F.col("t.end") - len(CLOSE) - F.col("t.chars") + 1).cast("int").alias("loss_start"), length.alias("loss_chars"), F.col("t.reply").alias("trainable"))


def read_back(examples: DataFrame) -> DataFrame:
    """What examples hold, by conversation: digests of all turns and of all trainable text.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    trained = F.when(F.col("trainable"), unescape(F.substring("text", F.col("loss_start"), F.col("loss_chars")))).otherwise("")
    parts = examples.groupBy("conv_id").agg(F.max_by("text", "example").alias("all"), F.sort_array(F.collect_list(F.struct("example", trained.alias("said")))).alias("loss"), F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    turns = F.slice(F.split("all", r"<\|im_start\|>"), F.lit(2), F.size(F.split("all", r"<\|im_start\|>")))

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        said = F.substring(written, F.length(role) + 2, F.length(written) - F.length(role) - 1 - len(CLOSE))
        return F.concat(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))), F.lit("\n"), unescape(said), F.lit("\n"))

    said = F.array_join(F.transform("loss", lambda x: x["said"]), "")
    return parts.withColumns({"turns": turns, "said": said}).select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"), F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"), "formatted_chars")
