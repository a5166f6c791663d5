"""Word-frequency jobs over the ``texts`` corpus table.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/texts.parquet``
(plus ``stop_words`` where needed).  Rows that repeat a ``text_id`` are copies
of one load and count once; every ``text_id`` counts, revisions of a file
included.  Lines, cleaning, tokens and words follow
:mod:`wordtally.functions.text`.

Each job's reference SQL (DuckDB dialect, over views named like the tables)
sits next to it as a ``*_SQL`` constant; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import (
    blank_line_count,
    clean_line,
    extract_runs as extract_runs_expr,
    label_line,
    line_count,
    text_words,
)
from wordtally.operators.corpus import (
    clean_lines,
    distinct_rows,
    drop_empty,
    first_lines,
    line_figures,
    split_text_lines as split_lines_of,
    tokenize_lines as tokens_of,
    words,
)
from wordtally.operators.counts import distinct_values, project_counts, vocabulary_stats, word_counts
from wordtally.operators.ranking import (
    count_order,
    global_positions,
    prefix_offsets,
    top_counts,
    top_counts_per_group,
    top_k,
    top_lexical,
)
from wordtally.sources.tables import read_table, spread
from wordtally.streaming.storage import VersionedTable
from wordtally.work import job_dir, work_partitions

TOP_K = 15

# ---------------------------------------------------------------------------
# Reference SQL: shared CTEs (DuckDB).  ``t`` keeps one row per text_id,
# ``lines``/``clean``/``tokens``/``words`` follow the text model.
# ---------------------------------------------------------------------------
CORPUS_CTES = r"""
WITH t AS (
  SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY text_id) = 1
), parts AS (
  SELECT text_id, path, collection, lang, loaded_at,
         regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a
  FROM t WHERE body IS NOT NULL AND body <> ''
), lines AS (
  SELECT text_id, path, collection, lang, loaded_at,
         generate_subscripts(a, 1) - 1 AS line_no, unnest(a) AS line
  FROM parts
), clean AS (
  SELECT text_id, path, collection, lang, loaded_at, line_no,
         lower(trim(regexp_replace(regexp_replace(line, '[^A-Za-z0-9 ]+', '', 'g'), ' {2,}', ' ', 'g'))) AS line
  FROM lines
), tokens AS (
  SELECT text_id, path, collection, lang, loaded_at, line_no,
         generate_subscripts(string_split(line, ' '), 1) - 1 AS token_no,
         unnest(string_split(line, ' ')) AS token
  FROM clean
), words AS (
  SELECT text_id, path, collection, lang, loaded_at, line_no, token_no, token AS word
  FROM tokens WHERE token <> ''
), counts AS (
  SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word
)
"""


def _texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``text_id, columns...`` (default ``body``), one row per ``text_id``."""
    texts = read_table(spark, data_dir, "texts")
    return distinct_rows(texts, "text_id", columns or ("body",), work_partitions(spark))


def _figures_per_text(spark: SparkSession, data_dir: str, **figures: F.Column) -> DataFrame:
    """``text_id`` with figures taken from each body where it lies.  Copies of a text agree in them, so ``max`` merges copies."""
    rows = spread(read_table(spark, data_dir, "texts")).select("text_id", *(f.alias(name) for name, f in figures.items()))
    return rows.groupBy("text_id").agg(*(F.max(name).alias(name) for name in figures))


def _corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(words(_texts(spark, data_dir)))


# --------------------------------------------------------------------- counts

MOST_COMMON_WORDS_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 15
"""


def most_common_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words of the corpus.

    One shuffle for copies of a text, one for the counts: the plan is scan,
    de-duplicate, tokenize (one regex pass per body), partial count, exchange,
    final count, ``TakeOrderedAndProject``.  Stop words stay in.
    """
    return top_counts(_corpus_counts(spark, data_dir), k)


CORPUS_WORD_COUNTS_SQL = CORPUS_CTES + "SELECT word, cnt FROM counts"


def corpus_word_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``word, cnt``: the whole frequency table, written as a Parquet table.

    ``output`` (default: a new folder under the session's checkpoint folder) is a
    :class:`wordtally.streaming.storage.VersionedTable`.  Each run adds a snapshot
    that replaces the earlier result for readers; nothing is deleted.  Returns
    the table as read back from it.
    """
    table = VersionedTable(output or job_dir(spark, "corpus_word_counts"))
    newest = table.latest()
    version = 0 if newest is None else newest + 1
    table.write(_corpus_counts(spark, data_dir), version)
    return table.read(spark, version)


FREQUENCY_VALUES_SQL = CORPUS_CTES + "SELECT cnt FROM counts"


def frequency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cnt``: the counts of the frequency table without their words."""
    return project_counts(_corpus_counts(spark, data_dir))


DISTINCT_WORDS_SQL = CORPUS_CTES + "SELECT DISTINCT word FROM words"


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``: the corpus vocabulary, each word once.  Copies of a text add no word, so they stay in."""
    return distinct_values(words(spread(read_table(spark, data_dir, "texts"))))


CORPUS_VOCABULARY_STATS_SQL = CORPUS_CTES + """
SELECT coalesce(sum(cnt), 0)::BIGINT AS words, count(*)::BIGINT AS vocabulary,
       CASE WHEN count(*) > 0 THEN sum(cnt)::DOUBLE / count(*) END AS mean,
       CASE WHEN count(*) > 0 THEN ((sum(cnt) * 100) // count(*))::DOUBLE / 100 END AS mean_trunc
FROM counts
"""


def corpus_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``words, vocabulary, mean, mean_trunc`` (means NULL with no words)."""
    return vocabulary_stats(_corpus_counts(spark, data_dir))


HAPAX_WORDS_SQL = CORPUS_CTES + "SELECT word FROM counts WHERE cnt = 1"


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``: words occurring exactly once in the corpus."""
    return _corpus_counts(spark, data_dir).where(F.col("cnt") == 1).select("word")


RANKED_WORD_COUNTS_SQL = CORPUS_CTES + """
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank FROM counts
"""


def ranked_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt, rank``: every word with its distinct, gap-free 1-based rank."""
    counts = _corpus_counts(spark, data_dir)
    return global_positions(counts, count_order(), out="rank", base=1).select("word", "cnt", "rank")


WORDS_IN_ORDER_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, cnt FROM counts
"""


def words_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pos, word, cnt``: the frequency table in ascending binary word order."""
    counts = _corpus_counts(spark, data_dir)
    return global_positions(counts, [F.col("word").asc()], out="pos", base=1).select("pos", "word", "cnt")


WORD_LENGTH_HISTOGRAM_SQL = CORPUS_CTES + """
SELECT length(word)::BIGINT AS length, sum(cnt)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_words
FROM counts GROUP BY 1
"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``length, occurrences, distinct_words`` per word length (from the frequency table)."""
    counts = _corpus_counts(spark, data_dir)
    return counts.groupBy(F.length("word").cast("long").alias("length")).agg(
        F.sum("cnt").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
    )


LONGEST_WORDS_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY length(word) DESC, word)::BIGINT AS rank, word,
       length(word)::BIGINT AS length, cnt
FROM counts ORDER BY length(word) DESC, word LIMIT 15
"""


def longest_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, length, cnt``: the ``k`` longest distinct words."""
    counts = _corpus_counts(spark, data_dir).withColumn("length", F.length("word").cast("long"))
    best = top_k(counts, k, [F.col("length").desc(), F.col("word").asc()])
    return best.select("rank", "word", "length", "cnt")


TOP_WORDS_WITHOUT_STOP_WORDS_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt
FROM counts WHERE word NOT IN (SELECT word FROM stop_words)
ORDER BY cnt DESC, word LIMIT 15
"""


def top_words_without_stop_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, cnt``: top words after dropping every stop word of any language.

    The stop list is a small table; once its size is checked it is broadcast
    into an anti join applied to the frequency table (after the count), so
    the join touches one row per distinct word and moves no counts.
    """
    stop = read_table(spark, data_dir, "stop_words").select("word").distinct()
    counts = _corpus_counts(spark, data_dir).join(stop, "word", "left_anti")
    return top_counts(counts, k)


DOCUMENT_FREQUENCY_SQL = CORPUS_CTES + """
SELECT word, count(DISTINCT text_id)::BIGINT AS texts, count(*)::BIGINT AS cnt FROM words GROUP BY word
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, texts, cnt``: texts holding each word and its occurrences.

    Counted per (text, word) first, so the second aggregate sees each word
    once per text and needs no distinct-count state.
    """
    per_text = word_counts(words(_texts(spark, data_dir), keep=["text_id"]), by=["text_id"])
    return per_text.groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("texts"), F.sum("cnt").cast("long").alias("cnt")
    )


COLLECTION_WORD_COUNTS_SQL = CORPUS_CTES + """
SELECT collection, word, count(*)::BIGINT AS cnt FROM words GROUP BY collection, word
"""


def collection_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``collection, word, cnt``: frequency table per collection (NULL is a group)."""
    return word_counts(words(_texts(spark, data_dir, "collection", "body"), keep=["collection"]), by=["collection"])


COLLECTION_HAPAX_SHARE_SQL = CORPUS_CTES + """
, c AS (SELECT collection, word, count(*) AS cnt FROM words GROUP BY collection, word)
SELECT collection, count(*)::BIGINT AS vocabulary, (count(*) FILTER (cnt = 1))::BIGINT AS hapaxes,
       (count(*) FILTER (cnt = 1))::DOUBLE / count(*) AS share
FROM c GROUP BY collection
"""


def collection_hapax_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``collection, vocabulary, hapaxes, share``: how much of a collection's vocabulary occurs only once in it."""
    counts = collection_word_counts(spark, data_dir).groupBy("collection").agg(
        F.count(F.lit(1)).alias("vocabulary"), F.count_if(F.col("cnt") == 1).alias("hapaxes")
    )
    return counts.withColumn("share", F.col("hapaxes") / F.col("vocabulary"))


TOP_WORDS_BY_COLLECTION_SQL = CORPUS_CTES + """
SELECT collection, rank, word, cnt FROM (
  SELECT collection, word, count(*)::BIGINT AS cnt,
         row_number() OVER (PARTITION BY collection ORDER BY count(*) DESC, word)::BIGINT AS rank
  FROM words GROUP BY collection, word
) WHERE rank <= 15
"""


def top_words_by_collection(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``collection, rank, word, cnt``: the ``k`` most frequent words per collection."""
    return top_counts_per_group(collection_word_counts(spark, data_dir), ["collection"], k)


def _lang_key(lang: str = "lang") -> F.Column:
    """Declared language trimmed and lower-cased; other values stay as they are."""
    return F.lower(F.trim(F.col(lang)))


TOP_WORDS_BY_LANG_SQL = CORPUS_CTES + """
SELECT lang, rank, word, cnt FROM (
  SELECT lower(trim(lang)) AS lang, word, count(*)::BIGINT AS cnt,
         row_number() OVER (PARTITION BY lower(trim(lang)) ORDER BY count(*) DESC, word)::BIGINT AS rank
  FROM words GROUP BY lower(trim(lang)), word
) WHERE rank <= 15
"""


def top_words_by_lang(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``lang, rank, word, cnt``: top words per normalised declared language."""
    texts = _texts(spark, data_dir, "lang", "body").withColumn("lang", _lang_key())
    counts = word_counts(words(texts, keep=["lang"]), by=["lang"])
    return top_counts_per_group(counts, ["lang"], k)


SHARED_VOCABULARY_BY_COLLECTION_SQL = CORPUS_CTES + """
, vocab AS (SELECT DISTINCT collection, word FROM words WHERE collection IS NOT NULL)
, sizes AS (SELECT collection, count(*) AS v FROM vocab GROUP BY collection)
, shared AS (
  SELECT x.collection AS a, y.collection AS b, count(*) AS shared
  FROM vocab x JOIN vocab y ON x.word = y.word AND x.collection < y.collection GROUP BY 1, 2
)
SELECT sa.collection AS a, sb.collection AS b, coalesce(s.shared, 0)::BIGINT AS shared,
       (sa.v + sb.v - coalesce(s.shared, 0))::BIGINT AS union_words
FROM sizes sa JOIN sizes sb ON sa.collection < sb.collection
LEFT JOIN shared s ON s.a = sa.collection AND s.b = sb.collection
"""


def shared_vocabulary_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b, shared, union_words`` for every pair of collections ``a < b``.

    Words are first reduced to their *membership*: the sorted set of
    collections that use them.  Words with the same membership are counted
    together, so pairs of collections are expanded once per distinct
    membership rather than once per word, and the work stays bounded by the
    number of collections however large the vocabulary grows.  Pairs that
    share nothing come from numbering the collections and joining each one to
    those ranked after it.
    """
    vocab = (
        words(spread(read_table(spark, data_dir, "texts")), keep=["collection"])
        .where(F.col("collection").isNotNull())
        .select("collection", "word")
        .distinct()
    )
    sizes = vocab.groupBy("collection").agg(F.count(F.lit(1)).alias("v"))
    membership = vocab.groupBy("word").agg(F.sort_array(F.collect_set("collection")).alias("m"))
    per_set = membership.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    "m",
                    lambda x, i: F.transform(
                        F.slice("m", i + 2, F.greatest(F.size("m") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("a"), y.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    shared = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.sum("n").cast("long").alias("shared")
    )
    # Number the collections (one row each) and join each to those after it.
    numbered = sizes.withColumn("i", F.row_number().over(Window.orderBy("collection"))).withColumn(
        "c", F.count(F.lit(1)).over(Window.partitionBy())
    )
    firsts = numbered.where(F.col("i") < F.col("c")).select(
        F.col("collection").alias("a"),
        F.col("v").alias("va"),
        F.explode(F.sequence(F.col("i") + 1, F.col("c"))).alias("j"),
    )
    later = numbered.select(F.col("collection").alias("b"), F.col("v").alias("vb"), F.col("i").alias("j"))
    return (
        firsts.join(later, "j")
        .join(shared, ["a", "b"], "left")
        .select(
            "a",
            "b",
            F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared"),
            (F.col("va") + F.col("vb") - F.coalesce(F.col("shared"), F.lit(0))).cast("long").alias("union_words"),
        )
    )


# ----------------------------------------------------------- lines and tokens

SPLIT_TEXT_LINES_SQL = CORPUS_CTES + "SELECT text_id, line_no::BIGINT AS line_no, line FROM lines"


def split_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, line``: raw lines of every text, blank lines included."""
    return split_lines_of(_texts(spark, data_dir))


CLEAN_CORPUS_LINES_SQL = CORPUS_CTES + "SELECT text_id, line_no::BIGINT AS line_no, line FROM clean"


def clean_corpus_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``text_id, line_no, line``: every line cleaned, written as a new Parquet table.

    ``output`` must not exist yet (default: a new folder under the session's
    checkpoint folder).
    """
    target = output or job_dir(spark, "clean_corpus_lines")
    clean_lines(split_lines_of(_texts(spark, data_dir))).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


TOKENIZE_LINES_SQL = CORPUS_CTES + """
SELECT text_id, line_no::BIGINT AS line_no, token_no::BIGINT AS token_no, token FROM tokens
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, token_no, token``: every token, empty ones included."""
    return tokens_of(clean_lines(split_lines_of(_texts(spark, data_dir))))


CORPUS_WORDS_SQL = CORPUS_CTES + """
SELECT text_id, line_no::BIGINT AS line_no, token_no::BIGINT AS token_no, word FROM words
"""


def corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, token_no, word``: every word with its position."""
    tokens = tokens_of(clean_lines(split_lines_of(_texts(spark, data_dir))))
    return drop_empty(tokens, "token").withColumnRenamed("token", "word")


EXTRACT_RUNS_SQL = CORPUS_CTES + r"""
, runs AS (
  SELECT text_id, line_no, regexp_extract_all(line, '[A-Za-z0-9 ]+') AS r FROM lines
)
SELECT text_id, line_no::BIGINT AS line_no, (generate_subscripts(r, 1) - 1)::BIGINT AS run_no, unnest(r) AS run
FROM runs
"""


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, run_no, run``: maximal runs of letters, digits and spaces per raw line."""
    lines = split_lines_of(_texts(spark, data_dir))
    return lines.select(
        "text_id", "line_no", F.posexplode(extract_runs_expr("line")).alias("run_no", "run")
    ).withColumn("run_no", F.col("run_no").cast("long"))


TOKEN_CENSUS_SQL = CORPUS_CTES + """
SELECT (SELECT count(*) FROM t)::BIGINT AS texts,
       (SELECT count(*) FROM lines)::BIGINT AS lines,
       (SELECT count(*) FROM tokens)::BIGINT AS tokens,
       (SELECT count(*) FROM tokens WHERE token = '')::BIGINT AS empty_tokens,
       (SELECT count(*) FROM words)::BIGINT AS words
"""


def token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``texts, lines, tokens, empty_tokens, words`` (zeros when empty).

    A blank cleaned line is exactly one empty token and a non-blank cleaned
    line has none, so every figure comes from per-body array sizes in one
    aggregate, without creating line or token rows.
    """
    stats = _figures_per_text(spark, data_dir, **line_figures("body"))
    zero = F.lit(0).cast("long")
    return stats.agg(
        F.count(F.lit(1)).cast("long").alias("texts"),
        F.coalesce(F.sum("lines"), zero).cast("long").alias("lines"),
        F.coalesce(F.sum(F.col("words") + F.col("blank_lines")), zero).cast("long").alias("tokens"),
        F.coalesce(F.sum("blank_lines"), zero).cast("long").alias("empty_tokens"),
        F.coalesce(F.sum("words"), zero).cast("long").alias("words"),
    )


WORDS_PER_TEXT_SQL = CORPUS_CTES + """
SELECT t.text_id,
       coalesce((SELECT count(*) FROM clean c WHERE c.text_id = t.text_id), 0)::BIGINT AS lines,
       coalesce((SELECT count(*) FROM clean c WHERE c.text_id = t.text_id AND c.line = ''), 0)::BIGINT AS blank_lines,
       coalesce((SELECT count(*) FROM words w WHERE w.text_id = t.text_id), 0)::BIGINT AS words,
       coalesce((SELECT count(DISTINCT word) FROM words w WHERE w.text_id = t.text_id), 0)::BIGINT AS distinct_words
FROM t
"""


def words_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, lines, blank_lines, words, distinct_words`` per distinct text.

    All figures come from array sizes inside each row; only they are shuffled.
    """
    different = F.coalesce(F.size(F.array_distinct(text_words("body"))), F.lit(0)).cast("long")
    return _figures_per_text(spark, data_dir, **line_figures("body"), distinct_words=different)


TOP_LEXICAL_TOKENS_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY token DESC)::BIGINT AS pos, token
FROM tokens ORDER BY token DESC LIMIT 5
"""


def top_lexical_tokens(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``pos, token``: the ``k`` greatest tokens in binary order, duplicates kept.

    Each body gives its own ``k`` greatest: words first, then the empty tokens of
    its blank lines, which sort lowest.  Copies of a text are merged after that.
    """
    blanks = F.array_repeat(F.lit(""), F.least(blank_line_count("body"), F.lit(k)).cast("int"))
    own = F.slice(F.concat(F.sort_array(text_words("body"), asc=False), blanks), 1, k)
    texts = spread(read_table(spark, data_dir, "texts")).select("text_id", own.alias("own"))
    return top_lexical(texts.distinct().select(F.explode("own").alias("token")), k)


# ------------------------------------------------------------ ordered lines

CORPUS_LINE_INDEX_SQL = CORPUS_CTES + """
SELECT text_id, line_no::BIGINT AS line_no,
       (row_number() OVER (ORDER BY text_id, line_no) - 1)::BIGINT AS idx FROM lines
"""


def _line_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, n, start``: each text's number of lines, and the number of lines in all texts before it."""
    per_text = _figures_per_text(spark, data_dir, n=line_count("body"))
    return prefix_offsets(per_text, "text_id", "n", out="start").select("text_id", "n", "start")


def _indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, line, idx`` with the global gap-free line index.

    Each text's first index is the number of lines in all texts with a
    smaller ``text_id``: a prefix sum over one row per text (its line count,
    taken from any copy), never over the lines themselves.  The offsets are
    joined to the texts, not to their lines: copies are merged in partitions
    keyed by ``text_id`` alone, so only the small offsets table moves and is
    hashed per partition (no sort of bodies); lines are split afterwards,
    each numbered ``start + line_no`` where it is created.
    """
    raw = read_table(spark, data_dir, "texts")
    starts = _line_starts(spark, data_dir).select("text_id", "start")
    texts = distinct_rows(raw, "text_id", ["body"], work_partitions(spark))
    placed = texts.join(starts.hint("shuffle_hash"), "text_id")
    lines = split_lines_of(placed, keep=("text_id", "start"))
    return lines.withColumn("idx", F.col("start") + F.col("line_no")).drop("start")


def corpus_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text_id, line_no, idx``: global 0-based line index in (text_id, line_no) order.

    Texts are only counted: the number of lines before a text, and its own
    number of lines, give all of its indexes.
    """
    starts = _line_starts(spark, data_dir).where("n > 0")
    numbered = starts.select("text_id", "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("line_no"))
    return numbered.select("text_id", "line_no", (F.col("start") + F.col("line_no")).alias("idx"))


LABELLED_CORPUS_LINES_SQL = CORPUS_CTES + """
SELECT (row_number() OVER (ORDER BY text_id, line_no) - 1)::BIGINT AS idx,
       ((row_number() OVER (ORDER BY text_id, line_no) - 1)::VARCHAR || ': ' || line) AS label
FROM clean
"""


def labelled_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``idx, label``: every cleaned line rendered as ``'<idx>: <line>'``."""
    lines = _indexed_lines(spark, data_dir)
    return lines.select("idx", label_line("idx", clean_line("line")).alias("label"))


FIRST_CORPUS_LINES_SQL = CORPUS_CTES + """
SELECT (row_number() OVER (ORDER BY text_id, line_no) - 1)::BIGINT AS idx, line
FROM clean ORDER BY text_id, line_no LIMIT 15
"""


def _first_lines(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """``text_id, line_no, line``: the first ``n`` lines of every text; copies of a text are merged as such lines."""
    return first_lines(spread(read_table(spark, data_dir, "texts")), n).distinct()


def first_corpus_lines(spark: SparkSession, data_dir: str, n: int = TOP_K) -> DataFrame:
    """``idx, line``: the first ``n`` cleaned lines of the corpus in corpus order.

    No global index is needed: each body contributes at most its first ``n``
    lines and a top-n by (text_id, line_no) keeps ``n`` rows per task.
    """
    head = _first_lines(spark, data_dir, n)
    order = [F.col("text_id").asc(), F.col("line_no").asc()]
    best = top_k(head, n, order, out="idx")
    return best.select((F.col("idx") - 1).alias("idx"), clean_line("line").alias("line"))


TEXT_PREVIEWS_SQL = CORPUS_CTES + """
SELECT text_id, line_no::BIGINT AS idx, line, (line_no::VARCHAR || ': ' || line) AS label
FROM clean WHERE line_no < 15
"""


def text_previews(spark: SparkSession, data_dir: str, n: int = TOP_K) -> DataFrame:
    """``text_id, idx, line, label``: the first ``n`` cleaned lines of every text."""
    head = _first_lines(spark, data_dir, n)
    clean = head.select("text_id", F.col("line_no").alias("idx"), clean_line("line").alias("line"))
    return clean.withColumn("label", label_line("idx", "line"))
