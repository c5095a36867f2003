"""Quality rules: word statistics per text, and lines that many documents of a host share.

Menus, notices and other boilerplate recur across the documents of one host.  Lines are
hashed after normalising case, spacing and digits, the distinct documents holding each are
counted per host, and lines over the limit are taken out; a document left with too little
of its text is rejected.  Copies of a document must not make its own lines look like
boilerplate, so documents count as distinct only if they also differ in the lines that few
documents hold.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Word statistics of every whole text (null: no words): ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words inside any
    three-word run that occurs twice or more) and ``base_failed`` (fewer than 50 words,
    or more than half of them repeated).  The columns ``carried`` are passed on.
    The result is stored: a filter on it would otherwise be planned below these steps and
    split the text again for every word."""
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    runs = F.transform(F.sequence(F.lit(0), F.col("n") - 3),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter("placed", lambda x, k: (x["h"].eqNullSafe(F.get("placed", k - 1)["h"]))
                     | (x["h"].eqNullSafe(F.get("placed", k + 1)["h"])))
    covered = F.flatten(F.array(*[F.transform("twice", lambda x: x["i"] + k) for k in range(3)]))
    counted = (docs.select("doc_id", *carried, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                           F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"), worded.alias("lines"))
               .withColumns({"n": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
                             "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines"))})
               .withColumn("runs", F.when(F.col("n") >= 3, runs).otherwise(F.array().cast("array<bigint>")))
               .withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
               .withColumn("twice", twice)
               .select("doc_id", *carried, F.col("n").cast("long").alias("n_words"),
                       *[F.col(c).cast("long") for c in ("word_chars", "n_symbols", "n_dup_lines")],
                       F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))
               .withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0)))
               .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    return stored(counted, "text-statistics")


def normalised_lines(text) -> F.Column:
    """Hash and length of each line with a word, in order, as an array of structs."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " "), r"\d+", "0")
    worded = F.filter(F.transform(F.split(plain, "\n"), F.trim), lambda line: line != "")
    return F.transform(worded, lambda line: F.struct(F.xxhash64(line).alias("h"), F.length(line).alias("chars")))


def text_key(host: str) -> F.Column:
    """Equal for equal texts of one host, whatever their ids: the rules judge them alike."""
    parts = (F.coalesce("text", F.lit("")), F.col(host))
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def boilerplate_lines(docs: DataFrame, host: str = "source", least: int = 20) -> DataFrame:
    """The lines that more than ``least`` distinct documents of their host hold, however
    large it is: one row per distinct text and line, with its :func:`text_key`, ``h``, its ``chars`` there
    in all and the document's ``all_chars``."""
    placed = F.transform("lines", lambda x, i: F.struct(x["h"].alias("h"), x["chars"].alias("chars"), i.alias("i")))
    firsts = F.filter(placed, lambda x, i: ~x["h"].eqNullSafe(F.get("lines", i - 1)["h"]))
    times = lambda x, k: F.coalesce(F.get("firsts", k + 1)["i"], F.size("lines")) - x["i"]
    combined = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x["h"]))
    held = stored(
        docs.select(text_key(host).alias("text_key"), F.col(host).alias("host"), F.array_sort(normalised_lines(F.col("text"))).alias("lines"))
        .withColumn("firsts", firsts)
        .select("text_key", "host", F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"]).alias("all_chars"),
                F.size("firsts").alias("n_lines"), combined("firsts").alias("all_lines"),
                F.inline(F.transform("firsts", lambda x, k: F.struct(x["h"].alias("h"), (x["chars"] * times(x, k)).alias("chars"))))),
        "lines")
    many = (held.groupBy(F.col("host").alias("many_host"), F.col("h").alias("many_h")).agg(F.count("*").alias("n"))
            .where(F.col("n") > least))
    # What tells a document from others is all its lines under the limit, or else its rarest line.
    rest = F.when(F.col("n_lines") == F.size("lines"), F.array_min("lines")["h"]).otherwise(
        F.col("all_lines").bitwiseXOR(combined("lines")))
    shared = stored(
        held.join(many, (F.col("h") == F.col("many_h")) & F.col("host").eqNullSafe(F.col("many_host")))
        .groupBy("text_key").agg(*[F.first(c).alias(c) for c in ("host", "all_chars", "n_lines", "all_lines")],
                               F.collect_set(F.struct("n", "h", "chars")).alias("lines"))
        .select("text_key", "host", "all_chars", rest.alias("rest"), "lines"), "shared-lines")
    over = (shared.select("host", "rest", F.explode("lines.h").alias("h")).distinct().groupBy("host", "h").agg(F.count("*").alias("n"))
            .where(F.col("n") > least).select(F.col("host").alias("over_host"), F.col("h").alias("over_h")))
    return (shared.select("text_key", "host", "all_chars", F.inline("lines"))
            .join(over, (F.col("h") == F.col("over_h")) & F.col("host").eqNullSafe(F.col("over_host")))
            .select("text_key", "h", "chars", "all_chars"))


def _judged(docs: DataFrame, host: str = "source", least: int = 20, keep_share: float = 0.3) -> DataFrame:
    lost = stored(boilerplate_lines(docs, host, least).groupBy("text_key").agg(
        (F.sum("chars") / F.first("all_chars")).alias("boilerplate"), F.collect_list("h").alias("lines")), "boilerplate")
    return (text_statistics(docs.withColumn("text_key", text_key(host)), "text_key").join(lost, "text_key", "left")
            .withColumn("boilerplate", F.coalesce("boilerplate", F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate") <= 1 - keep_share)))


def judge_documents(docs: DataFrame, **limits) -> DataFrame:
    """:func:`text_statistics`, the share of each text in boilerplate lines
    (``boilerplate``), their hashes (``lines``) and ``kept``: neither ``base_failed`` nor
    left with less than ``keep_share`` (0.3) of its text.  One row per row of ``docs``; ids
    may repeat or be null.  ``limits`` are ``keep_share`` and those of :func:`boilerplate_lines`."""
    return _judged(docs, **limits).drop("text_key")


def apply_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with the boilerplate lines
    taken out of ``text``.  Other columns may have any name."""
    key, lines = free_name("_key", docs), free_name("_lines", docs)
    kept = stored(_judged(docs, host, **limits).where("kept").select(F.col("text_key").alias(key), F.col("lines").alias(lines))
                  .dropDuplicates([key]), "kept-texts")
    line_hash = lambda line: F.get(normalised_lines(line), F.lit(0))["h"]
    clean = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains(lines, line_hash(line)), F.lit(False)))
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(clean, "\n"))
    return (docs.withColumn(key, text_key(host)).join(kept, key)
            .select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns]))
