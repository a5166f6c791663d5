"""Turn a table of text bodies into lines, tokens and words.

All functions are lazy ``DataFrame -> DataFrame`` steps that compose with
``DataFrame.transform``.  Column names are parameters; the defaults match the
``texts`` table (``text_id``, ``body``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import (
    EOL,
    FINAL_EOL,
    blank_line_count,
    clean_line,
    line_count,
    split_lines,
    text_words,
    tokenize,
)
from wordtally.work import ensure_checkpoint_dir


def distinct_rows(
    df: DataFrame, key: str, columns: Sequence[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """``key, columns...``: one row per ``key``, where rows sharing a key are exact copies.

    Because copies are identical, dropping exact duplicates of the whole
    (projected) row leaves one row per key.  Spark plans that as a hash
    aggregate keyed by the row, with a map-side partial step: a key with very
    many copies reaches its reducer as one row per map task, and long text
    values are hashed, never sorted (keeping "the first" value per key would
    need a sort-based aggregate over every body).  Name only the columns the
    job uses, so the scan reads nothing more; default: all columns.

    ``partitions`` fixes the number of partitions of that shuffle (hashed by
    ``key``), for jobs whose next step is CPU-heavy, such as tokenizing: the
    adaptive planner would otherwise merge partitions by their shuffled
    bytes, leaving cores idle while few tasks do the regular-expression
    work.  The rows stay partitioned by ``key`` for later joins on it.  The
    map-side partial step is then skipped, which suits keys that have only a
    few copies each (never use it for a key that may be hot).
    """
    rest = [c for c in (columns if columns is not None else df.columns) if c != key]
    projected = df.select(key, *rest)
    if partitions:
        projected = projected.repartition(partitions, key)
    return projected.distinct()


#: A list of up to so many rows, which take about 20 MB, is sent to every executor.
MAX_SENT_ROWS = 100_000


def with_few(table: DataFrame, few: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """``table`` joined with a list that is usually short, so that ``table`` need not be shuffled.

    The list is written and counted first.  If it is short, every executor gets
    it; otherwise both are shuffled.  That is not left to Spark, whose guess at
    the size of words taken from compressed texts is far too low: it would send
    millions of rows through the driver.
    """
    ensure_checkpoint_dir(table.sparkSession)
    few = few.checkpoint()
    return table.join(F.broadcast(few) if few.count() <= MAX_SENT_ROWS else few.hint("merge"), on, how)


def last_rows(table: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """``columns`` of one row per ``key``: the last by ``order``, and one of those that are equal in it.

    Texts stay where they are.  Only keys, ``order`` and the rows' places in
    their files are shuffled, to list the rows to leave out.  ``table`` must be a
    Parquet scan.
    """
    file, row = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    places = table.select(key, F.struct(*order, file, row).alias("_at"))
    last = places.groupBy(key).agg(F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    others = places.join(last, key).where("_at <> _last").select("_at._file", "_at._row")
    return with_few(table.select(*columns, file, row), others, ["_file", "_row"], "left_anti").select(*columns)


def split_text_lines(
    texts: DataFrame, body: str = "body", keep: Sequence[str] = ("text_id",)
) -> DataFrame:
    """``keep..., line_no BIGINT, line STRING``: raw lines of every body."""
    return texts.select(
        *keep, F.posexplode(split_lines(body)).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long"))


def first_lines(
    texts: DataFrame, n: int, body: str = "body", keep: Sequence[str] = ("text_id",)
) -> DataFrame:
    """Like :func:`split_text_lines` but only lines ``0 .. n-1`` of each body.

    The split stops after ``n`` lines (``split`` with a limit), so a huge body
    costs no more than its first lines plus one scan for the final terminator.
    """
    b = F.col(body)
    head = F.when(F.length(b) > 0, F.split(F.regexp_replace(b, FINAL_EOL, ""), EOL, n + 1))
    return (
        texts.select(*keep, F.posexplode(head).alias("line_no", "line"))
        .where(F.col("line_no") < n)
        .withColumn("line_no", F.col("line_no").cast("long"))
    )


def clean_lines(lines: DataFrame, line: str = "line", out: str = "line") -> DataFrame:
    """Replace (or add as ``out``) the cleaned form of each line."""
    return lines.withColumn(out, clean_line(line))


def tokenize_lines(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ("text_id", "line_no")
) -> DataFrame:
    """``keep..., token_no BIGINT, token STRING`` from cleaned lines.

    A blank cleaned line gives one row with the empty token.
    """
    return lines.select(
        *keep, F.posexplode(tokenize(line)).alias("token_no", "token")
    ).withColumn("token_no", F.col("token_no").cast("long"))


def drop_empty(df: DataFrame, column: str = "word") -> DataFrame:
    """Keep rows whose ``column`` is a non-empty string (drops NULL too)."""
    return df.where(F.col(column) != "")


def words(texts: DataFrame, body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., word STRING``: one row per word occurrence of every body.

    Uses the single-pass body tokenizer; no line rows are created.
    """
    return texts.select(*keep, F.explode(text_words(body)).alias("word"))


def line_figures(body: str = "body") -> dict[str, Column]:
    """``lines``, ``blank_lines`` (lines cleaning to '') and ``words`` of a body.

    Computed by counting passes over the body, so no line or word rows are
    created or shuffled.
    """
    return {
        "lines": line_count(body),
        "blank_lines": blank_line_count(body),
        "words": F.coalesce(F.size(text_words(body)), F.lit(0)).cast("long"),
    }


def line_stats(texts: DataFrame, body: str = "body", keep: Sequence[str] = ("text_id",)) -> DataFrame:
    """``keep..., lines, blank_lines, words`` per body (see :func:`line_figures`)."""
    return texts.select(*keep, *(figure.alias(name) for name, figure in line_figures(body).items()))
