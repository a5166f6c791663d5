"""Column expressions for splitting, cleaning and tokenizing text.

Every function here maps Columns to a Column and runs inside Spark's JVM
(regular expressions, ``split``, ``lower``), so it stays in whole-stage
codegen and never ships rows to Python.

Text model
----------
* A *body* (a whole file or document) splits into lines at ``\\r\\n`` (one
  terminator), ``\\r`` or ``\\n``.  A terminator at the very end adds no line
  and a NULL or empty body has no lines at all.  This is how Spark's own text
  reader splits a file.
* *Cleaning* a line deletes every character other than ASCII letters, digits
  and the space, collapses runs of spaces to one, trims, and finally
  lower-cases.  Deleting (not replacing) means ``under_score`` and
  ``well-known`` each stay one word; lower-casing last means characters such
  as the Kelvin sign are deleted instead of turning into ASCII letters.
* A *token* is a piece of a cleaned line split at each space; a blank cleaned
  line gives exactly one empty token.  A *word* is a non-empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators accepted inside a body, longest first so "\r\n" is one.
EOL = r"\r\n|\r|\n"
# One terminator at the very end of a body (\z: end of input, not of a line).
FINAL_EOL = r"(?:\r\n|\r|\n)\z"
# Characters that survive cleaning: ASCII letters, digits and the space.
KEEP = "A-Za-z0-9 "
# The same set for deletion.  Without flags, Java's \p{Alnum} is exactly
# [A-Za-z0-9]; as a negated class it runs several times faster than the
# spelled-out ranges, which dominates the cost of cleaning a corpus.
DROP_PATTERN = r"[^\p{Alnum} ]+"
# Deletion for whole bodies, keeping line terminators so words never fuse across lines.
BODY_DROP_PATTERN = r"[^\p{Alnum} \r\n]+"
SPACE_RUNS = " {2,}"
# From the first ASCII letter or digit of a line to the line's end.
NON_BLANK_LINE = r"\p{Alnum}[^\r\n]*"
# Runs of kept characters, as matched on a raw line.
RUN_PATTERN = f"[{KEEP}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(body: Column | str) -> Column:
    """Array of the raw lines of a body, terminators removed.

    NULL for a NULL or empty body, so ``explode``/``posexplode`` yield no row.
    """
    b = _col(body)
    return F.when(F.length(b) > 0, F.split(F.regexp_replace(b, FINAL_EOL, ""), EOL, -1))


def line_count(body: Column | str) -> Column:
    """Number of lines of a body (0 for NULL or empty), without building the lines."""
    b = _col(body)
    terminators = F.regexp_count(F.regexp_replace(b, FINAL_EOL, ""), F.lit(EOL))
    return F.coalesce(F.when(F.length(b) > 0, terminators + 1), F.lit(0)).cast("long")


def blank_line_count(body: Column | str) -> Column:
    """Number of lines of a body that clean to the empty string (0 for NULL or empty).

    A line is blank exactly when it holds no ASCII letter or digit.  Each
    other line has one match of :data:`NON_BLANK_LINE` (from its first letter
    or digit to its end), so this is one counting pass over the body.
    """
    b = _col(body)
    return (line_count(b) - F.coalesce(F.regexp_count(b, F.lit(NON_BLANK_LINE)), F.lit(0))).cast("long")


def clean_line(line: Column | str) -> Column:
    """Clean one line: delete, collapse spaces, trim, then lower-case."""
    kept = F.regexp_replace(_col(line), DROP_PATTERN, "")
    return F.lower(F.trim(F.regexp_replace(kept, SPACE_RUNS, " ")))


def tokenize(clean: Column | str) -> Column:
    """Tokens of a cleaned line: split at each space, '' for a blank line."""
    return F.split(_col(clean), " ", -1)


def text_words(body: Column | str) -> Column:
    """All words of a whole body as one array, without materialising lines.

    Equivalent to splitting into lines, cleaning each line, tokenizing and
    dropping empty tokens: a word can never span a line terminator or a
    space, and every other character is deleted.  One regular-expression pass
    over the body replaces one pass per line, which is what makes corpus-wide
    counts cheap.
    """
    kept = F.lower(F.regexp_replace(_col(body), BODY_DROP_PATTERN, ""))
    return F.filter(F.split(kept, "[ \r\n]+", -1), lambda w: w != "")


def marked_words(body: Column | str) -> Column:
    """All words of a body in order, with ``"\\n"`` standing between the words of different lines.

    Words that follow each other directly in a line are neighbours in this
    array, and no others are.  So phrases need no line rows.
    """
    kept = F.lower(F.regexp_replace(_col(body), BODY_DROP_PATTERN, ""))
    return F.filter(F.split(F.regexp_replace(kept, EOL, " \n "), " +", -1), lambda w: w != "")


def line_words(line: Column | str) -> Column:
    """All words of one line (no terminators inside) as an array.

    Same as cleaning the whole line, splitting at spaces and dropping empty
    tokens; any ``\\r`` or ``\\n`` inside the value is deleted like other
    characters.  NULL for a NULL line.
    """
    kept = F.lower(F.regexp_replace(_col(line), DROP_PATTERN, ""))
    return F.filter(F.split(kept, " +", -1), lambda w: w != "")


def blank_line(line: Column | str) -> Column:
    """True when a raw line cleans to the empty string."""
    return ~_col(line).rlike("[A-Za-z0-9]")


def extract_runs(line: Column | str) -> Column:
    """Array of the maximal runs of ASCII letters, digits and spaces, in order."""
    return F.regexp_extract_all(_col(line), F.lit(RUN_PATTERN), 0)


def append_suffix(word: Column | str, suffix: str = "s") -> Column:
    """The word followed by ``suffix``, with no grammar rules."""
    return F.concat(_col(word), F.lit(suffix))


def char_length(word: Column | str) -> Column:
    """Length in Unicode code points, as BIGINT."""
    return F.length(_col(word)).cast("long")


def label_line(idx: Column | str, line: Column | str) -> Column:
    """Render ``'<idx>: <line>'``; a blank line keeps the trailing space."""
    return F.concat(_col(idx).cast("string"), F.lit(": "), _col(line))


def floor_ratio(num: Column | str, den: Column | str) -> Column:
    """floor(num * 100 / den) / 100 computed on integers; NULL when den is 0.

    Flooring a floating-point quotient misreads values such as 21/20, so the
    division is integral and only the final scaling is a double.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scaled = n * 100
    # Exact floor division for d > 0: subtract the non-negative remainder first.
    whole = (scaled - F.pmod(scaled, d)) / d
    return F.when(d > 0, whole / F.lit(100.0)).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
