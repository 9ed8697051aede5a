"""Quality rules for text, in DataFrame operations only.

Surface rules count words, symbols and repeats. The verdict on the rest compares each text
with two word models: of trusted documents, and of the whole corpus. Both are counts of
hashed one- and two-word sequences; a text's score is its mean log-likelihood ratio between
them, so length does not matter. One threshold decides for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
# Hash buckets of the word models (a power of two), and the count that each bucket has besides its own and the
# expected one, so that rare words say little.
BUCKETS = 1 << 16
SMOOTHING = 10.0
# Least score of a kept document. Ordinary text lies near 0, text unlike the trusted
# documents well below.
THRESHOLD = -0.1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _with_word_hashes(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with _hashes, the hash of every word of the text (null: none) in order, and
    word_chars. They are made by a generator: Spark moves filters and expressions below a
    plain column, where they would split each text anew for every word."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE), "")
    made = F.transform(F.array(words), lambda w: F.struct(
        F.transform(w, lambda x: F.xxhash64(x)).alias("_hashes"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars")))
    return docs.select(*[c for c in docs.columns if c not in ("_hashes", "word_chars")], F.inline(made))


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    windows = F.slice(F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2))),
                      F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
    first = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("words"))

    def same(placed: Column) -> Column:
        return F.filter(placed, lambda p, i: F.coalesce(p["g"] == F.get(placed, i - 1)["g"], F.lit(False))
                        | F.coalesce(p["g"] == F.get(placed, i + 1)["g"], F.lit(False)))

    def counted(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("at"))))
        starts = F.sort_array(F.transform(F.flatten(F.transform(F.array(placed), same)), lambda p: p["at"]))
        covered = F.aggregate(starts, first, lambda seen, at: F.struct(
            at.alias("at"), (seen["words"] + F.least(F.lit(3), at - seen["at"])).alias("words")))
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), covered["words"]).otherwise(F.lit(0))

    # an array's only element is computed once, however often the function names it
    return F.get(F.transform(F.array(windows), counted), F.lit(0)).cast("long")


def surface_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words. A null text has no words. Columns of these names are replaced."""
    return _counted(_with_word_hashes(docs, text_col), text_col).drop("_hashes")


def _counted(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_symbols": (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).cast("long"),
        "n_dup_lines": F.get(repeats, F.lit(0)).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_hashes"))})


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1))


def _pair(hashes: Column, x: Column, i: Column) -> Column:
    """Hash of word ``i``, whose own hash is ``x``, and the next one."""
    return F.xxhash64(x, F.get(hashes, i + 1))


def _features(hashes: Column) -> Column:
    """Hash buckets of every word and every pair of neighbours."""
    return F.concat(F.transform(hashes, _bucket),
                    F.transform(hashes, lambda x, i: _bucket(_pair(hashes, x, i))))


def ratio_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row, ``weights``: for each bucket, the logarithm of its count in the documents whose
    ids ``trusted`` lists over the count expected from its share in all documents. Without
    trusted documents, zeros."""
    # always a merge join: one plan for any number of trusted documents
    ids = trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct().hint("merge")
    flagged = docs.select(id_col, text_col).join(ids, F.col(id_col) == F.col("_trusted"), "left")
    counts = (_with_word_hashes(flagged.select("_trusted", text_col), text_col)
              .select(F.col("_trusted").isNotNull().cast("long").alias("target"),
                      F.explode(_features(F.col("_hashes"))).alias("id"))
              .groupBy("id").agg(F.sum("target").alias("target"), F.count("*").alias("raw")))
    every = docs.sparkSession.range(BUCKETS).join(counts, "id", "left").na.fill(0)
    listed = every.agg(F.array_sort(F.collect_list(F.struct("id", "target", "raw"))).alias("b"),
                       F.sum("target").alias("targets"), F.sum("raw").alias("raws"))
    expected = F.col("targets") / F.greatest(F.col("raws"), F.lit(1))
    ratio = F.transform("b", lambda b: F.log((b["target"] + SMOOTHING) / (b["raw"] * expected + SMOOTHING)))
    return listed.select(F.when(F.col("targets") > 0, ratio)
                         .otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("weights"))


def score_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with the surface counts, ``ratio`` (the mean log-likelihood
    ratio; 0 without words), ``base_failed`` (under 50 words, or over half of them in
    repeated windows) and ``kept``: not base_failed, and ratio at ``THRESHOLD`` or above."""
    # A constant of the plan: one number for each bucket, whatever the corpus.
    weights = ",".join(map(repr, ratio_weights(docs, trusted, id_col, text_col).first().weights))
    weights = F.split(F.lit(weights), ",").cast("array<double>")
    counted = _counted(_with_word_hashes(docs, text_col), text_col)
    hashes = F.col("_hashes")
    ratios = F.transform(hashes, lambda x, i: F.get(weights, _bucket(x)) + F.get(weights, _bucket(_pair(hashes, x, i))))
    total = F.aggregate(ratios, F.lit(0.0), lambda s, r: s + r)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (counted.withColumn("ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(0.0))
              .withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= THRESHOLD)))
    # by a generator again, so that a filter on the verdict doesn't compute it twice
    found = [*COUNTS, "ratio", "base_failed", "kept"]
    return judged.select(*[c for c in docs.columns if c not in found], F.inline(F.array(F.struct(*found))))
