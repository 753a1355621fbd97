"""Quality rules over whole documents, with boilerplate found by how many documents of a host share a line.

Only built-in functions are used. Lines are compared in lower case, with single
spaces and digits as zeros. A line is boilerplate on a host when more than a
tenth of the host's documents, and at least ten, have it: a share, so that
copies of one document do not condemn it. Boilerplate lines are removed, and a
document that loses more than half of its words that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored
from chatpulse.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LINE_SHARE = 0.1
LINE_DOCUMENTS = 10
MAX_REMOVED = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), SPACE, " ")), "[0-9]", "0"))


def frequent_lines(docs: DataFrame, share: float = LINE_SHARE, least: int = LINE_DOCUMENTS) -> DataFrame:
    """Boilerplate line keys of each host (host, boilerplate), from ``host`` and ``text``.

    At most (lines of a document / share) keys can pass for a host. Hosts without any are left out.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), _line_key))
    sizes = docs.groupBy("host").agg(F.count("*").alias("documents"))
    counts = docs.select("host", F.explode(lines).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= least).alias("c")
    common = counts.join(sizes.alias("s"), F.col("c.host").eqNullSafe(F.col("s.host")))
    return (
        common.where(F.col("n") > share * F.col("documents"))
        .groupBy("c.host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def _judged(docs: DataFrame) -> DataFrame:
    """Counts, cleaned text and verdict, with the whole input row as ``document``."""
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("source").alias("host"), F.struct("*").alias("document")
    )
    # Stored, so that Spark knows its size: a small table is broadcast and no text is shuffled.
    common = stored(frequent_lines(texts).withColumnRenamed("host", "_host"), "lines")
    rows = texts.join(common, F.col("host").eqNullSafe(F.col("_host")), "left")
    rows = rows.withColumn("words", _words(F.col("text"))).withColumn("lines", F.split("text", "\n"))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    windows = F.when(
        F.col("n_words") > WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(1), F.col("n_words").cast("int") - (WINDOW_WORDS - 1)),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)),
        ),
    )
    rows = rows.withColumn("windows", windows)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ranked", F.when(repeats, ranked))
    twice = F.filter(
        "ranked",
        lambda x, i: (x["h"] == F.get("ranked", i - 1)["h"]) | F.coalesce(x["h"] == F.get("ranked", i + 1)["h"], F.lit(False)),
    )
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # Each repeated window covers its words up to where the next one begins.
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
        F.lit(0).cast("long"),
        lambda n, x: n + x,
    )
    filled = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("filled", filled)
    clean = F.when(
        F.col("boilerplate").isNull(), F.col("text")
    ).otherwise(F.array_join(F.filter("lines", lambda x: ~F.array_contains("boilerplate", _line_key(x))), "\n"))
    rows = rows.withColumn("clean_text", clean)
    rows = rows.select(
        "doc_id",
        "document",
        "n_words",
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        "clean_text",
        F.when(F.col("boilerplate").isNull(), F.col("n_words"))
        .otherwise(F.size(_words(F.col("clean_text")))).alias("_left"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rows = rows.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("_left") >= (1 - MAX_REMOVED) * F.col("n_words"))
    return rows.withColumn("kept", kept).drop("_left")


def quality_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, its cleaned text and the verdict.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, which is taken as the
    host; a null source is a host of its own. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    ``clean_text``, the text without boilerplate lines. A null text has no words and fails.
    """
    return _judged(docs).drop("document")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with cleaned texts and the columns of ``docs``."""
    # A row number in the filter keeps Spark from computing all counts a second time inside a pushed-down filter.
    rows = _judged(docs).withColumn("_row", F.monotonically_increasing_id()).where("kept AND _row >= 0")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return rows.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    return quality_rules(read_table(spark, tables_dir, "documents")).drop("clean_text")
