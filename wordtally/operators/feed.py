"""Building blocks for the live line feed (``feed_lines``).

Delivery is at least once: a ``line_id`` may arrive more than once, always as
an exact copy, so every job keeps one row per ``line_id``.  Each line is
cleaned and tokenized whole; a NULL line has no tokens.

Hour windows are ``[start, start + 1 hour)`` of ``written_at``, aligned to
whole UTC hours.  A line is *late* when it was received more than one hour
after its window's end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import line_words, utc_day, utc_hour_start
from wordtally.operators.corpus import distinct_rows

# Window length and how long after its window's end a line may arrive and still count.
WINDOW = "INTERVAL 1 HOUR"
ALLOWED_LATENESS = "INTERVAL 1 HOUR"
# The longest pause within a session, in microseconds.
PAUSE = 30 * 60 * 1_000_000


def distinct_lines(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``line_id, columns...``: one row per ``line_id`` (copies are identical).

    See :func:`wordtally.operators.corpus.distinct_rows`: a hash aggregate
    over the projected row, never a sort of the lines.
    """
    return distinct_rows(feed, "line_id", columns)


def feed_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., word``: one row per word occurrence of every line."""
    return lines.select(*keep, F.explode(line_words("line")).alias("word"))


def window_start(written_at: str = "written_at") -> Column:
    """Start of the UTC hour window of a line."""
    return utc_hour_start(written_at)


def is_late(written_at: str = "written_at", received_at: str = "received_at") -> Column:
    """True when a line arrived more than the allowed lateness after its window's end."""
    deadline = window_start(written_at) + F.expr(WINDOW) + F.expr(ALLOWED_LATENESS)
    return F.col(received_at) > deadline


def with_window(lines: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``late`` to feed lines."""
    return lines.withColumn("window_start", window_start()).withColumn("late", is_late())


def merge_sessions(parts: DataFrame, by: Sequence[str] = ("source_id",), pause: int = PAUSE) -> DataFrame:
    """``by..., started_at, ended_at, lines, words``: sessions at most ``pause`` microseconds apart become one.

    The result does not depend on how lines were first put into sessions, so
    sessions of new lines can be merged with stored ones at any time.
    """
    length = F.unix_micros("ended_at") - F.unix_micros("started_at") + pause
    gap = F.make_interval(secs=(length.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (
        parts.groupBy(*by, F.session_window("started_at", gap).alias("_session"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("lines").alias("lines"),
            F.sum("words").alias("words"),
        )
        .drop("_session")
    )


def line_sessions(lines: DataFrame) -> DataFrame:
    """``source_id, started_at, ended_at, lines, words`` of distinct feed lines.

    Sessions are formed within each day first.  So a source that writes much of
    the feed is spread over many tasks, and only its sessions meet in one.
    """
    each = lines.select(
        "source_id",
        utc_day("written_at").alias("_day"),
        F.col("written_at").alias("started_at"),
        F.col("written_at").alias("ended_at"),
        F.lit(1).cast("long").alias("lines"),
        F.coalesce(F.size(line_words("line")), F.lit(0)).cast("long").alias("words"),
    )
    return merge_sessions(merge_sessions(each, ["source_id", "_day"]).drop("_day"))
