"""Chat conversations as training windows of bounded length, with a loss mask.

Prefix sums of the turns' token counts choose spans of whole turns.  Each window
starts with the system turn, if there is one, and repeats as much of the turns
before its span as the history budget holds; repeated assistant turns are
masked, so every assistant turn is a target exactly once.  Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# What chat templates use as control strings.  In a text each gets a backslash after its first character, and
# one more if it has some there already.
CONTROL = r"(?:\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPE, ESCAPED = rf"([<\[])(\\*)({CONTROL})", rf"([<\[])\\(\\*)({CONTROL})"
TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """``text`` with its control strings made harmless; :func:`unescape` gives it back."""
    return F.regexp_replace(text, ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def token_count(text: Column) -> Column:
    """Words and signs of a text, the default measure of a turn."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def windows(conversations: DataFrame, budget: int = 1024, history: int = 256, tokens=token_count) -> DataFrame:
    """(conv_id, window, text, loss, repeated): the training windows of every conversation.

    ``text`` is the formatted window, ``loss`` lists the (start, length) of its
    targets in code points, and ``repeated`` counts the turns at its beginning
    that other windows hold too.  A span of turns takes ``budget - history``
    tokens less the system turn's; a longer turn is a span of its own, uncut.
    Turns are taken in order of turn, then role and text; repeated rows are
    repeated turns.  Null texts and roles are empty; rows without a
    conversation id form one conversation; an empty table gives no rows.
    """
    order = ("turn", "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in order[1:])).withColumn(
        "sum", F.sum(tokens(F.col("text"))).over(so_far))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*order, "sum"))).alias("turns"))
    systems = F.when(F.col("turns")[0]["role"] == "system", 1).otherwise(0)
    split = grouped.select("conv_id", F.slice("turns", F.lit(1), systems).alias("system"),
                           F.slice("turns", systems + 1, F.size("turns")).alias("body"))
    opening = F.coalesce(F.get("system", F.lit(0))["sum"], F.lit(0).cast("long"))
    split = split.withColumn("opening", opening).withColumn("sums", F.transform("body", lambda t: t["sum"])).withColumn(
        "room", F.greatest(F.lit(1), F.lit(budget - history) - F.col("opening")))
    # A span begins where the sum since the last beginning would pass the room.
    first = F.struct(F.array(F.lit(0)).alias("begins"), F.col("opening").alias("base"),
                     F.col("opening").alias("before"), F.lit(0).alias("place"))

    def step(state: Column, total: Column) -> Column:
        full = (total - state["base"] > F.col("room")) & (state["before"] > state["base"])
        return F.struct(
            F.when(full, F.concat(state["begins"], F.array(state["place"]))).otherwise(state["begins"]).alias("begins"),
            F.when(full, state["before"]).otherwise(state["base"]).alias("base"), total.alias("before"),
            (state["place"] + 1).alias("place"))

    begins = split.withColumn("begins", F.aggregate("sums", first, step, lambda state: state["begins"]))
    spans = begins.select("*", F.posexplode("begins").alias("window", "begin"))
    end = F.coalesce(F.get("begins", F.col("window") + 1), F.size("body"))
    before = F.when(F.col("begin") > 0, F.get("sums", F.col("begin") - 1)).otherwise(F.col("opening"))
    # Turns before the span that fit into the history: those whose preceding sum is near enough.
    fits = F.size(F.filter(F.slice("sums", 1, F.greatest(F.col("begin") - 1, F.lit(0))),
                           lambda total: F.col("before") - total <= history))
    recalled = fits + F.when((F.col("begin") > 0) & (F.col("before") - F.col("opening") <= history), 1).otherwise(0)
    chosen = spans.withColumn("end", end).withColumn("before", before).withColumn("recalled", recalled)
    repeated = (F.when(F.col("window") == 0, 0).otherwise(F.size("system")) + F.col("recalled")).alias("repeated")
    shown = F.concat("system", F.slice("body", F.col("begin") - F.col("recalled") + 1,
                                       F.col("end") - F.col("begin") + F.col("recalled")))
    formatted = F.transform(shown, lambda t: F.struct(
        F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("target")))
    laid = chosen.select("conv_id", "window", repeated, formatted.alias("shown"))
    whole = F.concat_ws("", F.transform("shown", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE + "\n"))))
    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("place"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def mask(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length"))
        counts = t["target"] & (state["place"] >= F.col("repeated"))
        return F.struct((state["at"] + F.length(t["head"]) + F.length(t["text"]) + len(CLOSE) + 1).alias("at"),
                        (state["place"] + 1).alias("place"),
                        F.when(counts, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    return laid.select("conv_id", "window", whole.alias("text"),
                       F.aggregate("shown", nothing, mask, lambda state: state["loss"]).alias("loss"), "repeated")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, targets, formatted_chars): the conversations that :func:`windows` formatted.

    ``turns`` are all (role, text) in order, read from the windows' texts without
    the repeated ones; ``targets`` are the texts under the loss mask.
    """
    parts = F.regexp_extract_all("text", F.lit(TURN), F.lit(0))
    own = F.transform(F.slice(parts, F.col("repeated") + 1, F.size(parts)), lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, TURN, 1)).alias("role"), unescape(F.regexp_extract(t, TURN, 2)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    each = formatted.select("conv_id", F.struct("window", own.alias("turns"), targets.alias("targets")).alias("part"),
                            F.length("text").alias("chars"))
    parts = F.array_sort(F.collect_list("part"))
    return each.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.flatten(F.transform("parts", lambda p: p["targets"])).alias("targets"), "formatted_chars")


def digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation's turns and targets, read back from its windows."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    targets = F.concat_ws("", "targets")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
