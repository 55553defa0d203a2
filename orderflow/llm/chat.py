"""Chat conversations formatted as training texts that fit a token budget.

Prefix sums of the turns' tokens choose where a conversation is cut, always
between turns.  Every window after the first repeats the leading system turn and
a few earlier turns as context; what is repeated is left out of the loss mask,
so each assistant turn is learned exactly once.  All of it is DataFrame
expressions: one shuffle by conversation, no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_CLOSING = len(CLOSE) + 1  # with the line end after it


def escape(text: Column) -> Column:
    r"""``text`` without ``<|``: each ``<``, backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_line(role: Column) -> Column:
    r"""A role as one line: a backslash becomes ``\b`` and a line end ``\n``."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _role_of_line(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"),
                              F.lit("\\")))


def count_tokens(text: Column) -> Column:
    """Words and single signs of a text: a tokenizer-free estimate of its tokens."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def _item(array: Column | str, position: Column) -> Column:
    """Element at a position from 1; NULL outside the array."""
    return F.get(array, position - 1)


def format_conversations(turns: DataFrame, budget: int = 2048, history_turns: int = 2,
                         turn_tokens: Callable[[Column], Column] = count_tokens) -> DataFrame:
    """One row per window: conv_id, window, text, loss_spans, repeated, tokens.

    ``turns`` has conv_id, turn, role, text; other columns are ignored.  A window
    holds whole turns of at most ``budget`` tokens, unless one turn (with the
    system turn) is longer by itself; nothing is cut or dropped.  ``loss_spans``
    lists start (from 0) and length, in characters of ``text``, of what the loss
    counts: the assistant turns that are new in the window.  ``repeated`` is the
    number of turns at its start that earlier windows have had.

    NULL roles and texts count as empty.  Turns with equal numbers, NULL turns
    first, follow in order of role and text; repeated rows are turns of their
    own.  An empty table gives no window.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    numbered = clean.select(
        "conv_id", F.row_number().over(order).alias("at"), "role", "text",
        F.sum(turn_tokens(F.col("text")).cast("long") + 4).over(
            order.rowsBetween(Window.unboundedPreceding, 0)).alias("prefix"))
    whole = (numbered.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text", "prefix")))
                  .alias("turns"))
             .withColumn("prefix", F.col("turns.prefix"))
             .withColumn("has_system", F.col("turns")[0]["role"] == "system")
             .withColumn("system_tokens", F.when(F.col("has_system"), F.col("prefix")[0])
                         .otherwise(F.lit(0).cast("long"))))

    body = F.when(F.col("has_system"), 2).otherwise(1)
    before = lambda at: F.coalesce(_item("prefix", at - 1), F.lit(0).cast("long"))

    def next_turn(state: Column, at: Column) -> Column:
        """Keep the window open, or start one at this turn with what history fits."""
        end = _item("prefix", at)
        fits = F.filter(F.sequence(F.greatest(body, at - history_turns), at), lambda back: (
            F.col("system_tokens") + end - before(back) <= budget))
        back = F.coalesce(_item(fits, F.lit(1)), at)
        opened = F.struct(
            F.concat(state["spans"], F.array(F.struct(at.alias("first"), back.alias("back"))))
            .alias("spans"), (before(back) - F.col("system_tokens")).alias("base"))
        return F.when(end - state["base"] <= budget, state).otherwise(opened)

    one = F.lit(1)
    start = F.struct(F.array(F.struct(one.alias("first"), one.alias("back"))).alias("spans"),
                     F.lit(0).cast("long").alias("base"))
    later = F.slice(F.sequence(one, F.size("turns")), F.lit(2), F.size("turns"))
    spans = F.aggregate(later, start, next_turn, lambda state: state["spans"])
    windows = (whole.withColumn("spans", spans)
               .select("*", F.posexplode("spans").alias("window", "span"))
               .withColumn("next", F.coalesce(F.get("spans", F.col("window") + 1)["first"],
                                              F.size("turns") + 1)))
    first, back = F.col("span")["first"], F.col("span")["back"]
    system = F.when(F.col("has_system") & (first > 1), F.slice("turns", 1, 1)).otherwise(
        F.slice("turns", 1, 0))
    parts = F.transform(
        F.concat(system, F.slice("turns", back, F.col("next") - back)),
        lambda t: F.struct(
            F.concat(F.lit(OPEN), _role_line(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("text"),
            ((t["role"] == "assistant") & (t["at"] >= first)).alias("learned"),
            (t["at"] < first).alias("repeated")))

    def place(state: Column, part: Column) -> Column:
        start_at = state["end"] + F.length(part["head"])
        length = F.length(part["text"])
        span = F.array(F.struct(start_at.alias("start"), length.alias("length")))
        return F.struct((start_at + length + _CLOSING).alias("end"),
                        F.when(part["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nowhere = F.struct(F.lit(0).alias("end"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans"))
    tokens = (_item("prefix", F.col("next") - 1) - before(back)
              + F.when(first > 1, F.col("system_tokens")).otherwise(0))
    return windows.select("conv_id", "window", tokens.alias("tokens"), parts.alias("parts")).select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(
            p["head"], p["text"], F.lit(CLOSE + "\n"))), "").alias("text"),
        F.aggregate("parts", nowhere, place, lambda state: state["spans"]).alias("loss_spans"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("repeated"), "tokens")


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and learned texts parsed from formatted windows, one row per window.

    conv_id, window, ``turns`` (role and text of each turn that is new in the
    window), ``learned`` (the unescaped texts under the loss mask), n_chars.
    """
    pieces = F.split("text", r"<\|im_start\|>")  # what stands before the first is empty
    new = F.slice(pieces, F.col("repeated") + 2, F.greatest(F.size(pieces), F.lit(1)))
    turn = lambda piece: F.struct(
        _role_of_line(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape(F.substring(
            piece, F.length(F.substring_index(piece, "\n", 1)) + 2,
            F.length(piece) - F.length(F.substring_index(piece, "\n", 1)) - 1 - _CLOSING))
        .alias("text"))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"),
                          learned.alias("learned"), F.length("text").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What formatted windows say, per conversation, read back from their text.

    n_turns, turns_sha256 (role, line end, text, line end of each turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """
    read = read_windows(windows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = read.select("conv_id", F.struct(
        "window", said.alias("said"), F.array_join("learned", "").alias("learned"),
        F.size("turns").alias("n"), "n_chars").alias("w"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    total = lambda name: F.aggregate(F.col("w")[name], F.lit(0).cast("long"), lambda a, x: a + x)
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id", total("n").alias("n_turns"),
        F.sha2(F.array_join("w.said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        total("n_chars").alias("formatted_chars"))
