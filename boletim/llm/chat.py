"""Chat formatting into budgeted, turn-aligned training windows, with DataFrame functions only.

Prefix sums of turn tokens place every turn in one window.  A window opens with the
conversation's system turn and repeats the last turns before it as far as the history
allowance goes.  The loss covers each assistant text once, where it is no repetition.

A turn reads ``<turn ROLE>TEXT</turn>``, a repeated one ``<past ROLE>TEXT</turn>``.  Inside roles
and texts a backslash is written ``\\e`` and ``<`` is written ``\\l``, in roles also ``>`` as ``\\g``, so no text can look like a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 128
CHARS_PER_TOKEN = 4
_END = "</turn>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Null roles and
    texts are empty, rows of one turn follow by role and text, and rows without a conv_id form
    one conversation.  A turn is never cut: a window spans the turns that begin within a stretch of
    tokens short enough to leave room for the conversation's longest turn, its system turn and the
    history, which goes first where room is short.  So only a turn that exceeds ``budget`` together
    with the system turn makes a window exceed it, at four characters a token.  Returns ``conv_id``,
    ``window``, ``text`` and ``loss``, an array of ``start`` and ``end`` in code points of ``text``.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    later = conversation.orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    role, body = escape(F.col("role")), escape(F.col("text"))
    marks = len("<turn >") + len(_END)
    tokens = F.ceil((F.length(F.replace(role, F.lit(">"), F.lit("\\g"))) + F.length(body) + marks) / CHARS_PER_TOKEN)
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    placed = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("tokens", tokens)
        .withColumn("start", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("system", F.coalesce(F.max(F.when(leads, F.col("tokens"))).over(conversation), F.lit(0)))
        .withColumn("room", F.lit(budget) - F.col("system") - F.max("tokens").over(conversation))
        .withColumn("history", F.when(F.col("room") > history, history).otherwise(0))
        .withColumn("window", F.floor(F.col("start") / F.greatest(F.col("room") - F.col("history"), F.lit(1))))
        .withColumn("next_window", F.min("window").over(later))
        .withColumn("next_start", F.min("start").over(later))
    )
    repeats = F.col("next_window").isNotNull() & (F.col("next_start") - F.col("start") <= F.col("history")) & ~leads
    own = F.struct("window", F.lit(False).alias("past"))
    again = F.struct(F.col("next_window").alias("window"), F.lit(True).alias("past"))
    shown = placed.withColumn("at", F.explode(F.when(repeats, F.array(own, again)).otherwise(F.array(own))))
    past = F.col("at.past")
    head = F.concat(F.when(past, "<past ").otherwise("<turn "), F.replace(role, F.lit(">"), F.lit("\\g")), F.lit(">"))
    system = F.when(leads, F.concat(F.lit("<past system>"), body, F.lit(_END)))
    pieces = shown.select(
        "conv_id",
        F.col("at.window").alias("window"),
        F.struct(
            "place",
            F.concat(head, body, F.lit(_END)).alias("piece"),
            F.length(head).alias("skip"),
            F.length(body).alias("size"),
            ((F.col("role") == "assistant") & ~past).alias("target"),
        ).alias("p"),
        system.alias("system"),
    )
    in_window = Window.partitionBy("conv_id", "window").orderBy("p.place").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.sum(F.length("p.piece")).over(in_window) - F.length("p.piece") + F.col("p.skip")
    grouped = (
        pieces.withColumn("begin", begin)
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("p.place", "p.piece", "p.target", "begin", "p.size"))).alias("pieces"),
            F.max("system").alias("system"),
        )
        .withColumn("lead", F.first("system", ignorenulls=True).over(conversation.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)))
    )
    lead = F.coalesce("lead", F.lit(""))
    targets = F.filter("pieces", lambda p: p["target"])
    return grouped.select(
        "conv_id",
        "window",
        F.concat(lead, F.array_join(F.transform("pieces", lambda p: p["piece"]), "")).alias("text"),
        F.transform(
            targets,
            lambda p: F.struct((p["begin"] + F.length(lead)).alias("start"), (p["begin"] + F.length(lead) + p["size"]).alias("end")),
        ).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its windows: digests of its turns and of the text under the loss."""
    parts = F.filter(F.split("text", _END), lambda p: p.startswith("<turn "))
    turns = F.transform(parts, _turn)
    target = F.transform("loss", lambda s: unescape(F.substr("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = windows.select(
        "conv_id",
        F.struct("window", F.array_join(turns, "").alias("turns"), F.array_join(target, "").alias("loss")).alias("w"),
        F.size(parts).alias("n"),
        F.length("text").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.array_sort(F.collect_list("w")).alias("w"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(_joined("turns"), 256).alias("turns_sha256"),
        F.length(_joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(_joined("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn(part: Column) -> Column:
    """Role and text of one turn, each with a line end."""
    role = F.replace(F.substring_index(F.substr(part, F.lit(7)), ">", 1), F.lit("\\g"), F.lit(">"))
    text = F.substr(part, F.instr(part, ">") + 1)
    return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))


def _joined(field: str) -> Column:
    return F.array_join(F.transform("w", lambda w: w[field]), "")
