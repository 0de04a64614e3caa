"""Conversations as formatted training windows with a loss mask.

Prefix sums of the turns' tokens decide where a conversation is cut, always
between turns.  Every window opens with the system turn and the last turns of
the window before, as far as the history budget allows; both are repeats and
carry no loss, so each assistant text is a target once.

A turn reads ``<turn>role``, a line feed, the text and ``</turn>``.  ``&`` and
``<`` are escaped inside roles and texts, so nothing in them can pass for
markup, and ``read_windows`` gets the exact turns back.  Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def _unescaped(text: Column) -> Column:
    for code, plain in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def estimated_tokens() -> Column:
    """About four bytes a token, and four tokens for a turn's markup."""
    return F.ceil(F.octet_length("text") / 4) + 4


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Column | None = None, targets: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Cut ``conversations`` (conv_id, turn, role, text) into training windows.

    Returns conv_id, window (from 1), text, loss_spans (start and end of each
    target in code points of ``text``), repeated (how many leading turns are
    repeats) and tokens.  A window stays within ``budget`` tokens unless a
    single turn, or the system turn, is too long for it; no turn is ever cut.

    Turns are ordered by turn, role and text, nulls first.  Null roles and
    texts count as empty, repeated rows are turns of their own, and the rows
    without conv_id form one conversation.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", (tokens if tokens is not None else estimated_tokens()).cast("long"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("n")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    turns = (turns.withColumn("n", F.row_number().over(whole.orderBy("turn", "role", "text")))
             .withColumn("system", (F.col("n") == 1) & (F.col("role") == "system")))
    kept = F.when(F.col("system"), F.col("tokens")).otherwise(0)
    # turns of over half the room stand alone; a window takes the others that start
    # early enough for the longest of them to fit still
    small = F.when(F.col("load") <= F.col("room") / 2, F.col("load"))
    turns = (turns.withColumn("room", F.greatest(budget - history - F.max(kept).over(whole), F.lit(2)))
             .withColumn("load", F.col("tokens") - kept)
             .withColumn("reach", F.col("room") - F.coalesce(F.max(small).over(whole), F.lit(0)))
             .withColumn("step", F.floor(F.coalesce(F.sum("load").over(before), F.lit(0)) / F.col("reach")))
             .withColumn("large", F.col("load") > F.col("room") / 2))
    cut = ((F.col("step") != F.lag("step").over(ordered)) | F.col("large") | F.lag("large").over(ordered))
    after_system = F.coalesce(F.lag("system").over(ordered), F.lit(False))
    turns = (turns.withColumn("cut", F.coalesce(cut, F.lit(False)) & ~after_system)
             .withColumn("window", 1 + F.sum(F.col("cut").cast("int")).over(ordered))
             .withColumn("windows", F.max("window").over(whole)))
    to_end = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(0, Window.unboundedFollowing)
    last_seen = (F.when(F.col("system"), F.col("windows"))
                 .when((F.col("window") < F.col("windows")) & (F.sum("load").over(to_end) <= history),
                       F.col("window") + 1).otherwise(F.col("window")))
    head = F.concat(F.lit(OPEN), F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    placed = (turns.withColumn("last_seen", last_seen)
              .select("conv_id", "n", "role", "tokens", F.col("window").alias("own"),
                      F.length(head).alias("from"), F.length(_escaped(F.col("text"))).alias("size"),
                      F.concat(head, _escaped(F.col("text")), F.lit(CLOSE)).alias("piece"),
                      F.explode(F.sequence("window", "last_seen")).alias("window")))
    previous = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(previous), F.lit(0)) + F.col("from")
    is_target = F.col("role").isin(*targets) & (F.col("own") == F.col("window"))
    span = F.when(is_target, F.struct(start.alias("start"), (start + F.col("size")).alias("end")))
    return (placed.withColumn("span", span).groupBy("conv_id", "window")
            .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list("span")).alias("loss_spans"),
                 F.count_if(F.col("own") < F.col("window")).alias("repeated"), F.sum("tokens").alias("tokens"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"),
                    "loss_spans", "repeated", "tokens"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its formatted windows.

    Returns conv_id, turns (role and text of every turn, once, in order),
    loss_text (all text under the loss mask) and formatted_chars.
    """
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(_unescaped(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"),
                        _unescaped(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"))

    pieces = F.slice(F.split("text", CLOSE), F.col("repeated").cast("int") + 1,
                     (F.size(F.split("text", CLOSE)) - 1 - F.col("repeated")).cast("int"))
    masked = F.transform("loss_spans", lambda s: _unescaped(
        F.substring(F.col("text"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    parts = windows.select("conv_id", "window", F.transform(pieces, turn).alias("turns"),
                           F.array_join(masked, "").alias("loss"), F.length("text").alias("chars"))
    return (parts.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"),
                    F.array_join("parts.loss", "").alias("loss_text"), "formatted_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, per conversation, what reads back."""
    read = read_windows(format_conversations(conversations))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
