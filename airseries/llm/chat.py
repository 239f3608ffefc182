"""Chat conversations as one training text, with a loss mask, checked by parsing the text back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is ``<s>[INST] role [/INST] text </s>``.  A control string preceded by a backslash is plain text.
CONTROL = r"(</?s>|\[/?INST\])"
OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", " </s>"


def escape(text: Column) -> Column:
    """Put a backslash before every control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash from before every control string."""
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text).

    Turns start at every opening marker that isn't escaped; the first middle marker ends the role.
    """
    pieces = F.split(formatted, r"(?<!\\)<s>\[INST\] ")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r" (?<!\\)\[/INST\] ", 2)
        text = F.get(halves, F.lit(1))
        return F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"),
            unescape(F.substring(text, F.lit(1), F.length(text) - len(CLOSE))).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation as one text and mark what a model is to learn.

    ``turns`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.
    Null roles and texts count as empty.  Turns are ordered by ``turn`` (nulls first); ties by role and
    text, so repeated rows stay, side by side.  Each turn is first rendered as it is and parsed back.  If
    the parser doesn't return exactly that turn, or finds control strings beyond the template's own, the
    turn's control strings are escaped.  An empty table gives an empty result.

    Returns per conversation:

    - ``formatted``: the whole text.
    - ``segments``: the same text in pieces, each with ``learn``, true for the assistant's texts.
    - ``round_trip``: whether parsing ``formatted`` gives back the source turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    render = lambda r, t: F.concat(F.lit(OPEN), r, F.lit(MIDDLE), t, F.lit(CLOSE))
    plain = render(F.col("role"), F.col("text"))
    source = F.struct("role", "text")
    clash = (F.regexp_count(plain, F.lit(CONTROL)) != 4) | ~parse_turns(plain).eqNullSafe(F.array(source))
    rows = rows.withColumn("clash", clash).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("clash"), escape(F.col("role"))).otherwise(F.col("role")).alias("shown_role"),
        F.when(F.col("clash"), escape(F.col("text"))).otherwise(F.col("text")).alias("shown_text"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "shown_role", "shown_text")))
    grouped = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    piece = lambda t, learn: F.struct(t.alias("text"), learn.alias("learn"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), t.shown_role, F.lit(MIDDLE)), F.lit(False)),
                piece(t.shown_text, t.role == "assistant"),
                piece(F.lit(CLOSE), F.lit(False)),
            ),
        )
    )
    out = grouped.withColumn("segments", segments).withColumn("formatted", F.array_join("segments.text", ""))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return out.select("conv_id", "formatted", "segments", parse_turns(F.col("formatted")).eqNullSafe(source).alias("round_trip"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text.

    ``turns_sha256`` covers role, newline, text, newline of every turn.  ``loss_chars`` and
    ``loss_sha256`` cover the text to be learned, unescaped.
    """
    parsed = formatted.withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s.learn), lambda s: unescape(s.text))
    parsed = parsed.withColumn("loss", F.array_join(learned, ""))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
