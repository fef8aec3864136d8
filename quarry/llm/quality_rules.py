"""Quality rules with thresholds that follow each language and source.

Some rules are fixed: too few words, or too much text in phrases that the text repeats.
The others compare a document with its own kind. Mergeable quantile sketches
(KLL) of each measure are built per language and source and merged to one sketch per language
and one for all; the upper limit of a measure is its upper quartile plus a multiple of the
distance from the median to that quartile. Most texts have no symbols or repeats at all, so the sketches
hold what each share would be with one find more: that is never 0, and small where texts are long. A single
find rejects no text. Groups with few documents take the limits of their language or of all documents.
Others may go above those limits only if most of their texts do, so a source with much
junk cannot lift its own limit. A join hands the limits to the documents.

Everything runs as built-in column functions. The texts are read once; the measures are
written and both the sketches and the verdicts come from them.

Odd input: a null, empty or blank text has no words and fails the fixed rules. Null
languages and sources are groups like any other. Repeated rows and null ids pass through one
for one; an empty table gives an empty result. Columns other than the four named ones are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Fewer documents than this do not get limits of their own.
MIN_GROUP = 200
#: How many times the distance from median to upper quartile a measure may lie above that quartile.
SPREADS = 6.0
#: Each share's count and what it is a share of, and how much a single find adds to the count.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "line_share": ("n_dup_lines", "n_lines", 1),
    "repeat_share": ("n_repeat_words", "n_words", 2 * WINDOW_WORDS),
}
#: Groups whose limits are broadcast; with more, the join is left to Spark.
MAX_BROADCAST_GROUPS = 100_000
_BLANKS = " \t\n\x0b\f\r"


def _next(values: Column) -> Column:
    """Each element's right neighbour, as an array of the same length that ends in null."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values), F.lit(1)))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang``, ``source`` and the counts of every row's whole text that the rules use."""
    texts = docs.select(
        F.col(id_col).alias("id"), "lang", "source", F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    trimmed = F.btrim("text", F.lit(_BLANKS))
    has_word = lambda line: F.btrim(line, F.lit(_BLANKS)) != ""
    words = texts.select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_BLANKS}]+")).alias("words"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
    )
    last = F.size("words") - WINDOW_WORDS
    window = lambda k: F.xxhash64(*(F.get("words", k + j) for j in range(WINDOW_WORDS)))
    counted = words.select(
        "id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window)).alias("windows"),
    )
    # Windows are ordered by content, so that equal ones are neighbours; texts without any skip this.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    ordered = counted.select("*", F.when(repeats, placed).alias("placed")).drop("windows")
    neighbours = F.arrays_zip(F.col("placed").alias("a"), _next(F.col("placed")).alias("b"))
    equal = F.filter(neighbours, lambda z: z["a"]["h"] == z["b"]["h"])
    both = F.flatten(F.transform(equal, lambda z: F.array(z["a"]["k"], z["b"]["k"])))
    starts = ordered.select("*", F.array_sort(F.array_distinct(both)).alias("starts")).drop("placed")
    gaps = F.arrays_zip(F.col("starts").alias("a"), _next(F.col("starts")).alias("b"))
    covered = F.aggregate(
        gaps, F.lit(0), lambda total, z: total + F.least(F.lit(WINDOW_WORDS), F.coalesce(z["b"] - z["a"], F.lit(WINDOW_WORDS)))
    )
    return starts.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("starts")


def _share(name: str, more: int = 0) -> Column:
    """A share of :data:`SHARES`, or what it would be with ``more`` in the count."""
    part, whole, _ = SHARES[name]
    return (F.col(part) + more) / (F.greatest(F.col(whole), F.lit(1)) + more)


def _limits(shares: DataFrame) -> DataFrame:
    """The upper limit of each share for every language and source that occurs."""
    groups = cut_lineage(
        shares.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"),
            *(F.kll_sketch_agg_double(_share(name, one)).alias(name) for name, (_, _, one) in SHARES.items()),
        )
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in SHARES)]

    def quartiles(level: DataFrame, tag: str) -> DataFrame:
        at = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        keys = [c for c in ("lang", "source") if c in level.columns]
        return level.select(
            *keys, F.col("n").alias(f"n_{tag}"),
            *(at(name, 0.5).alias(f"{name}_middle_{tag}") for name in SHARES),
            *(at(name, 0.75).alias(f"{name}_high_{tag}") for name in SHARES),
        )

    own, by_lang = quartiles(groups, "own"), quartiles(groups.groupBy("lang").agg(*merged), "lang")
    everything = quartiles(groups.agg(*merged), "all")
    levels = (
        own.join(by_lang.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l"))).drop("l")
        .join(F.broadcast(everything))  # one row
    )

    def limit(name: str) -> Column:
        upper = None
        for tag in ("all", "lang", "own"):
            middle, high = F.col(f"{name}_middle_{tag}"), F.col(f"{name}_high_{tag}")
            here = high + SPREADS * (high - middle)
            upper = here if upper is None else (
                F.when(F.col(f"n_{tag}") < MIN_GROUP, upper).when(middle > upper, here).otherwise(F.least(here, upper))
            )
        return upper.alias(f"{name}_limit")

    # Sketches are built with random choices, so the limits are fixed once.
    return cut_lineage(levels.select(F.col("lang").alias("l"), F.col("source").alias("s"), *map(limit, SHARES)))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, limits and verdict for every row of ``docs``.

    ``base_failed`` tells that a fixed rule rejects the text; ``kept`` that no rule does.
    """
    shares = cut_lineage(measures(docs, id_col, text_col).select("*", *(_share(name).alias(name) for name in SHARES)))
    limits = _limits(shares)
    if limits.count() <= MAX_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    judged = shares.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    within = reduce(Column.__and__, (
        (F.col(part) <= one) | (F.col(name) <= F.col(f"{name}_limit")) for name, (part, _, one) in SHARES.items()
    ))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"),
        *SHARES, *(f"{name}_limit" for name in SHARES),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
