"""Quality rules for documents: figures about each text and lines that a host
repeats across its documents.  Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, spare_name, table, written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line in more than this many different documents of a host is boilerplate.
LINE_DOCUMENTS = 10
#: With this many versions of each document or more, a line stands for edits of few texts.
MOST_VERSIONS = 5
#: A document is depleted if boilerplate leaves less than this share of its words.
MIN_LEFT_PERCENT = 30


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more in ``windows``."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, words: total + words)

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = _bind(_bind(ordered, starts), covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found).cast("long")


def normal_line(line: Column) -> Column:
    """A line as it is compared: lower case, digits and white space evened out."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), SPACE, " "))


def measure(documents: DataFrame) -> DataFrame:
    """Figures of each text, its line hashes with their word counts, ``content``,
    which equal texts share, and ``gist``, which near copies mostly share."""
    text, host = F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))
    parts = documents.select("doc_id", host.alias("host"), text.alias("text"), row_key("doc_id", text, host).alias("row"), F.xxhash64(text).alias("content"))
    words = parts.withColumn("words", F.array_remove(F.split("text", SPACE), "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    hashed = words.select(
        "doc_id", "host", "row", "content", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(
            F.xxhash64(normal_line(x)).alias("hash"), F.size(F.array_remove(F.split(x, SPACE), "")).alias("words"))).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - WINDOW
    windows = hashed.withColumn("windows", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>")))
    return windows.select(
        "doc_id", "host", "row", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", _repeated_words(F.col("windows")).alias("n_repeat_words"),
        "lines", F.coalesce(F.array_min("windows"), F.xxhash64("hashes")).alias("gist"))


def boilerplate(measured: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``host`` and ``hash`` of lines in more than ``line_documents`` different
    documents of a host.  A text counts once, however often it is stored.  Near
    copies are not different documents either: if they make up most of those
    with a line, it belongs to one much-edited text and stays."""
    texts = measured.dropDuplicates(["host", "content"]).select("host", "gist", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    return (
        texts.groupBy("host", "hash", "gist").agg(F.count("*").alias("versions"))
        .groupBy("host", "hash").agg(F.count("*").alias("different"), F.sum("versions").alias("texts"))
        .where((F.col("different") > line_documents) & (MOST_VERSIONS * F.col("different") > F.col("texts")))
        .select("host", "hash"))


def judge(documents: DataFrame, line_documents: int = LINE_DOCUMENTS, min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept``, ``row`` (see :func:`row_key`) and ``cut``, the hashes of its
    boilerplate lines.

    ``base_failed``: under 10 words, or over a fifth of them in repeated 5-word
    windows.  ``kept``: not so, and enough is left without boilerplate lines.
    A NULL text has no words; documents without a ``source`` share one host.
    Repeated rows count as one document and get equal results.
    """
    measured = written(measure(documents), "measured")
    # A line of a busy host can sit in a third of all rows: 16 salts spread it.
    salts = F.sequence(F.lit(0), F.lit(15))
    common = boilerplate(measured, line_documents).select("host", "hash", F.explode(salts).alias("salt"))
    lines = measured.dropDuplicates(["row"]).select("row", "host", F.pmod("row", F.lit(16)).cast("int").alias("salt"), F.inline("lines"))
    cut = lines.join(common, ["host", "hash", "salt"]).groupBy("row").agg(
        F.sum("words").alias("cut_words"), F.collect_set("hash").alias("cut"))
    left = F.col("n_words") - F.coalesce("cut_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(cut, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= MIN_WORDS) & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"), "row", "cut")


def clean(documents: DataFrame) -> DataFrame:
    """The documents that pass, all columns, without their boilerplate lines."""
    row, cut = spare_name(documents, "row"), spare_name(documents, "cut")
    verdicts = judge(documents).where("kept").select(F.col("row").alias(row), F.col("cut").alias(cut)).dropDuplicates([row])
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(cut, F.xxhash64(normal_line(x))))
    return (
        documents.withColumn(row, row_key("doc_id", F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))))
        .join(verdicts, row)
        .withColumn("text", F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
        .drop(row, cut))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge(table(spark, tables_dir, "documents")).drop("row", "cut")
