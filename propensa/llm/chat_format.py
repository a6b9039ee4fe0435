"""Chat transcripts from event logs, rendered for training.

A log holds events per conversation: `message` starts one, `delta` adds streamed text to the latest,
`edit` replaces its text and `regenerate` empties it for a new answer. Events are put in order and
folded into final messages, which a template then renders. Inside texts the template's control
strings can't occur: a backslash follows every `<` and `[`, and reading back removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE_ROLE, END = "<|", "<|>", "</s>"
#: The role whose texts a model learns from.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("["))


def events_of_turns(turns: DataFrame) -> DataFrame:
    """A table of finished turns as a log: each row starts a message with its whole text."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """`conv_id`, `message` (its number, from 1), `role` and `text` after all events.

    Takes `conv_id`, `seq`, `event`, `role` and `text`. Null texts and roles count as empty, and
    unknown events as deltas. Events before a conversation's first message form a message of their
    own. Equal `seq` are ordered by role and text; repeated rows stay. Rows without `conv_id` form
    one conversation.
    """
    events = events.select("conv_id", "seq", F.coalesce("event", F.lit("delta")).alias("event"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("seq").asc_nulls_first(), "role", "text", "event")
    placed = events.withColumn("at", F.row_number().over(order))
    placed = placed.withColumn("message", F.greatest(F.lit(1), F.count(F.when(F.col("event") == "message", 1)).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    fresh = F.col("event").isin("message", "edit", "regenerate")
    kept = F.when(F.col("event") == "regenerate", F.lit("")).otherwise(F.col("text"))
    folded = placed.groupBy("conv_id", "message").agg(
        F.max(F.when(fresh, F.col("at"))).alias("since"),
        F.min_by("role", "at").alias("role"),
        F.sort_array(F.collect_list(F.struct("at", kept.alias("text")))).alias("parts"),
    )
    current = F.filter("parts", lambda part: F.col("since").isNull() | (part["at"] >= F.col("since")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(current, lambda part: part["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: `formatted`, and `loss_spans`, the learned texts in it as (start, length) from 1."""
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE_ROLE))
    pieces = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1
    placed = pieces.withColumn("start", start)
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("text")))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED, F.struct("start", F.length("body").cast("long").alias("length"))))).alias("loss_spans"),
    )
    return gathered.select("conv_id", F.array_join(F.transform("pieces", lambda piece: piece["text"]), "").alias("formatted"), "loss_spans")


def read_back(rendered: DataFrame) -> DataFrame:
    """`conv_id`, `turns` (role, text), `learned` (texts under the loss mask) and `formatted`, parsed from the rendered text."""
    parts = F.slice(F.split("formatted", END), 1, F.size(F.split("formatted", END)) - 1)
    fields = lambda part: F.split(F.substr(part, F.lit(len(OPEN) + 1)), r"<\|>")
    turns = F.transform(parts, lambda part: F.struct(unescape(fields(part)[0]).alias("role"), unescape(fields(part)[1]).alias("text")))
    learned = F.transform("loss_spans", lambda span: unescape(F.substring(F.col("formatted"), span["start"].cast("int"), span["length"].cast("int"))))
    return rendered.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted")


def format_digests(turns: DataFrame) -> DataFrame:
    """Renders conversations given by turn and reports on what reading them back gives.

    `n_turns`, `turns_sha256` over role and text of every turn, each followed by a line break;
    `loss_chars` and `loss_sha256` over the learned texts; `formatted_chars` of the rendered text.
    An empty table gives no rows.
    """
    read = read_back(render(final_messages(events_of_turns(turns))))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
