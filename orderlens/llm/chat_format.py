"""Conversations rebuilt from event logs and rendered for training.

A log holds, for each conversation, events in sequence: a whole message, a streamed delta that
adds to one, an edit that replaces one, or a regeneration that starts one anew. The events fold
into the final messages, which are rendered with control strings around them. Control strings
inside a text are escaped, so parsing gives back exactly what went in, and the spans that the
loss covers hold the assistant's words alone. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import narrow

#: Kinds of events that begin a message's text anew; a delta adds to it.
WHOLE = ("message", "edit", "regenerate")
#: Those of them that also take back what was said after the message.
REWINDING = ("edit", "regenerate")

#: Control strings. Each begins with <| and so can't occur in an escaped text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Puts a backslash into every <| and into what would read as an escaped one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): what each conversation says in the end.

    events: conv_id, seq, message (its place in the conversation), role, kind, text. Deltas join
    in order of seq, ties by text. An edit or regeneration of a message takes back what later
    messages said before it. Null texts count as empty; the last role given to a
    message holds. Events of an unknown or null kind count as deltas.
    """
    events = narrow(events, "conv_id", "seq", "message", "role", "kind", "text").withColumn("text", F.coalesce("text", F.lit("")))
    begins = F.coalesce(F.col("kind").isin(*WHOLE), F.lit(False))
    rewinds = F.coalesce(F.col("kind").isin(*REWINDING), F.lit(False))
    earlier = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    message = Window.partitionBy("conv_id", "message")
    return (
        events.withColumn("taken_back", F.max(F.when(rewinds, F.col("seq"))).over(earlier))
        .where(F.col("taken_back").isNull() | (F.col("seq") > F.col("taken_back")))
        .withColumn("last_role", F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(message))
        .withColumn("last_whole", F.max(F.when(begins, F.struct("seq", "text"))).over(message))
        .where(F.col("last_whole").isNull() | (F.struct("seq", "text") >= F.col("last_whole")))
        .groupBy("conv_id", "message").agg(
            F.coalesce(F.max("last_role.role"), F.lit("")).alias("role"),
            F.sort_array(F.collect_list(F.struct(F.col("seq"), (~begins).alias("adds"), F.col("text")))).alias("parts"))
        .select("conv_id", "message", "role", F.array_join(F.col("parts.text"), "").alias("text"))
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from (conv_id, message, role, text).

    loss_spans lists (start, length) of every learned_role text within formatted, in code points.
    """
    opening = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    pieces = (
        messages.withColumn("opening", opening).withColumn("body", escaped(F.col("text")))
        .withColumn("piece", F.concat("opening", "body", F.lit(END)))
        .withColumn("after", F.sum(F.length("piece")).over(Window.partitionBy("conv_id").orderBy("message")))
    )
    start = F.col("after") - F.length("piece") + F.length("opening")
    span = F.when(F.col("role") == learned_role,
                  F.struct(start.cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    return (
        pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "piece", span.alias("span")))).alias("turns"))
        .select("conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
                F.filter(F.col("turns.span"), lambda span: span.isNotNull()).alias("loss_spans"))
    )


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """final_messages, rendered: one row (conv_id, formatted, loss_spans) per conversation."""
    return render(final_messages(events), learned_role)


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")
    part = lambda turn, at: unescaped(F.element_at(F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"), at))
    return F.transform(turns, lambda turn: F.struct(part(turn, 1).alias("role"), part(turn, 2).alias("text")))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts that the loss covers, cut out by their spans and unescaped."""
    return F.transform(loss_spans, lambda span: unescaped(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def messages_as_events(conversations: DataFrame) -> DataFrame:
    """Stored turns (conv_id, turn, role, text) as events of whole messages.

    Rows that share a turn stay apart, in order of role and text; a null turn comes last.
    """
    turns = narrow(conversations, "conv_id", "turn", "role", "text")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("message"), "role", F.lit("message").alias("kind"), "text") \
        .withColumn("seq", F.col("message"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What rendered conversations hold, as digests read back from their output."""
    turns = parsed_turns(F.col("formatted"))
    learned = learned_texts(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return formatted.withColumn("turns", turns).withColumn("learned", F.array_join(learned, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
