"""Decision thresholds for scored rows, and how well scores tell the classes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _f1(tp: str, fp: str, positives: str):
    """2tp / (2tp + fp + fn), NULL if that is 0 / 0."""
    return F.try_divide(2.0 * F.col(tp), F.nullif(F.col(tp) + F.col(fp) + F.col(positives), F.lit(0)))


def ranked_scores(scores: DataFrame, folder: str) -> DataFrame:
    """For each model and distinct score of ``scores`` (model, score, label): its rows labelled 1 (ones) and
    0 (zeros), and those with this score or a higher one (tp, fp).

    Scores are laid out in ranges, saved in the new folder ``folder``. Each range is summed up by itself and
    starts from the sum of the ranges above it, so no task sees all scores of a model."""
    spark = scores.sparkSession
    counts = scores.groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    high_first = [F.col("model"), F.col("score").desc()]
    (counts.repartitionByRange(*high_first).withColumn("range", F.spark_partition_id()).write.parquet(folder))
    counts = spark.read.parquet(folder)
    above = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy("model", "range").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
              .select("model", "range", F.coalesce(F.sum("ones").over(above), F.lit(0)).alias("ones_above"),
                      F.coalesce(F.sum("zeros").over(above), F.lit(0)).alias("zeros_above")))
    within = Window.partitionBy("model", "range").orderBy(F.col("score").desc())
    return counts.join(starts, ["model", "range"]).select(
        "model", "score", "ones", "zeros", (F.col("ones_above") + F.sum("ones").over(within)).alias("tp"),
        (F.col("zeros_above") + F.sum("zeros").over(within)).alias("fp"))


def best_thresholds(scores: DataFrame, folder: str) -> DataFrame:
    """(model, auc, threshold, validation_f1) from ``scores`` (model, score, label 0 or 1).

    ``auc`` is the share of pairs of a 1 and a 0 in which the 1 scores higher, equal scores counting half;
    NULL without both labels. A row is predicted 1 if its score is at least ``threshold``, the score with
    the highest F1, ties to the highest score."""
    ranked = ranked_scores(scores, folder)
    totals = ranked.groupBy("model").agg(F.sum("ones").alias("positives"), F.sum("zeros").alias("negatives"))
    ranked = ranked.join(totals, "model")
    # zeros below a score, and half of those that share it
    beaten = F.col("ones") * (F.col("negatives") - F.col("fp") + F.col("zeros") / 2.0)
    best = F.max(F.struct(_f1("tp", "fp", "positives").alias("f1"), "score"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return ranked.groupBy("model", "positives", "negatives").agg(F.sum(beaten).alias("beaten"), best.alias("best")).select(
        "model", F.try_divide("beaten", F.nullif(pairs, F.lit(0.0))).alias("auc"),
        F.col("best.score").alias("threshold"), F.col("best.f1").alias("validation_f1"))


def measure_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(model, test_f1, test_accuracy) of ``scores`` (model, score, label 0 or 1) at each model's threshold."""
    hit = F.col("score") >= F.col("threshold")
    counts = (scores.join(thresholds.select("model", "threshold"), "model").groupBy("model")
              .agg(F.count_if(hit & (F.col("label") == 1)).alias("tp"), F.count_if(hit & (F.col("label") == 0)).alias("fp"),
                   F.count_if(F.col("label") == 1).alias("positives"), F.avg((hit == (F.col("label") == 1)).cast("int")).alias("test_accuracy")))
    return counts.select("model", _f1("tp", "fp", "positives").alias("test_f1"), "test_accuracy")
