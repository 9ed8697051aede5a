"""Naive Bayes and logistic regression jobs, and their validation reports.

Labelled points are parsed once and saved in the job folder. Models are saved as
small keyed tables (one row per class, or one row per dimension) and scoring reads
them back by key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.vectors import dot
from fjord.operators import bayes as NB
from fjord.operators import logistic as LR
from fjord.operators.metrics import align, confusion
from fjord.operators.thresholds import best_thresholds, measure_thresholds
from fjord.plans.clustering import read_labeled_points, write_labels
from fjord.session import ensure_checkpoint_dir, run_dir
from fjord.sources import models
from fjord.sources.points import WIDTH

SCORED_SPLITS = ("validation", "test")
RANDOM_START_SEED = 2020


def saved_labeled_points(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    path = f"{out}/labeled_points"
    read_labeled_points(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _train(points: DataFrame) -> DataFrame:
    return points.filter(F.col("split") == "train")


def _scored(points: DataFrame) -> DataFrame:
    return points.filter(F.col("split").isin(*SCORED_SPLITS))


def _validation(points: DataFrame) -> DataFrame:
    return points.filter(F.col("split") == "validation")


# ---- naive Bayes -------------------------------------------------------------------

def _bayes_model(spark: SparkSession, points: DataFrame, out: str) -> DataFrame:
    path = f"{out}/bayes_model"
    NB.fit(_train(points), WIDTH).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bayes_fit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per class: rows, prior, feature means and population variances; saved in ``out``."""
    out = out or run_dir(spark, "bayes_fit")
    return _bayes_model(spark, saved_labeled_points(spark, data_dir, out), out)


def bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation/test row and class, the naive Bayes log score."""
    out = run_dir(spark, "bayes_scores")
    points = saved_labeled_points(spark, data_dir, out)
    return NB.scores(_scored(points), _bayes_model(spark, points, out))


def _classify_bayes(spark: SparkSession, data_dir: str, job: str, spread: str):
    out = run_dir(spark, job)
    points = saved_labeled_points(spark, data_dir, out)
    predictions = NB.predict(_scored(points), _bayes_model(spark, points, out), spread)
    write_labels(predictions, f"{out}/predictions", "prediction")
    return points, predictions


def classify_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the training split; label the validation and test rows."""
    return _classify_bayes(spark, data_dir, "classify_bayes", "std")[1]


def classify_bayes_variance_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes labels with each stored variance used in place of the deviation."""
    return _classify_bayes(spark, data_dir, "classify_bayes_variance_spread", "variance")[1]


def bayes_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 metrics of naive Bayes on the validation split."""
    points, predictions = _classify_bayes(spark, data_dir, "bayes_validation_report", "std")
    return confusion(align(_validation(points), predictions))


def score_with_saved_bayes_model(spark: SparkSession, data_dir: str, fit_dir: str) -> DataFrame:
    """Label rows with the model table that ``bayes_fit`` saved in ``fit_dir``. Nothing is
    fitted."""
    points = saved_labeled_points(spark, data_dir, run_dir(spark, "score_with_saved_bayes_model"))
    return NB.predict(_scored(points), spark.read.parquet(f"{fit_dir}/bayes_model"))


# ---- logistic regression -------------------------------------------------------------

def _arranged(spark: SparkSession, points: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return LR.prepare(_train(points).select("point_id", "features", "label"), LR.SHARDS)


def logistic_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sharded epoch from zero weights."""
    out = run_dir(spark, "logistic_epoch")
    arranged = _arranged(spark, saved_labeled_points(spark, data_dir, out))
    return LR.weights_frame(spark, LR.epoch(arranged, [0.0] * WIDTH, LR.RATE))


def _fit_logistic(spark: SparkSession, data_dir: str, job: str, theta0=None, out: str | None = None):
    out = out or run_dir(spark, job)
    points = saved_labeled_points(spark, data_dir, out)
    theta0 = theta0 if theta0 is not None else [0.0] * WIDTH
    theta = LR.fit(spark, _arranged(spark, points), theta0, LR.EPOCHS, LR.RATE, f"{out}/weights")
    return points, theta


def logistic_fit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ten sharded epochs from zeros; the weights are saved in ``out`` after every epoch."""
    _, theta = _fit_logistic(spark, data_dir, "logistic_fit", out=out)
    return LR.weights_frame(spark, theta)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of each validation and test row."""
    points, theta = _fit_logistic(spark, data_dir, "logistic_scores")
    return LR.score(_scored(points), theta).select("point_id", "split", "probability")


def _classify_logistic(spark: SparkSession, data_dir: str, job: str, theta0=None):
    out = run_dir(spark, job)
    points, theta = _fit_logistic(spark, data_dir, job, theta0, out)
    predictions = LR.score(_scored(points), theta).select("point_id", "split", "prediction")
    write_labels(predictions, f"{out}/predictions", "prediction")
    return points, predictions


def classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split; label validation and test rows."""
    return _classify_logistic(spark, data_dir, "classify_logistic")[1]


def logistic_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 metrics of logistic regression on validation rows."""
    points, predictions = _classify_logistic(spark, data_dir, "logistic_validation_report")
    return confusion(align(_validation(points), predictions))


def logistic_epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log-loss and accuracy of the weights saved after each epoch, the zero start included,
    to see the fit converge."""
    out = run_dir(spark, "logistic_epoch_report")
    points, _ = _fit_logistic(spark, data_dir, "logistic_epoch_report", out=out)
    saved = {e: LR.load_weights(models.load_step(spark, f"{out}/weights", "epoch", e), WIDTH)
             for e in models.saved_steps(spark, f"{out}/weights", "epoch")}
    return LR.measure_epochs(_train(points), saved)


def logistic_fit_random_start(spark: SparkSession, data_dir: str,
                              seed: int = RANDOM_START_SEED) -> DataFrame:
    """Logistic regression from a random start: weights drawn uniformly from [0, 1),
    ten epochs, then labels for the validation and test rows."""
    theta0 = np.random.default_rng(seed).uniform(0.0, 1.0, WIDTH).tolist()
    return _classify_logistic(spark, data_dir, "logistic_fit_random_start", theta0)[1]


def score_with_saved_weights(spark: SparkSession, data_dir: str, fit_dir: str) -> DataFrame:
    """Score rows with the last weight table that ``logistic_fit`` saved in ``fit_dir``,
    matching weights to features by dim. Nothing is fitted."""
    points = saved_labeled_points(spark, data_dir, run_dir(spark, "score_with_saved_weights"))
    last = models.last_step(spark, f"{fit_dir}/weights", "epoch")
    if last is None:
        raise ValueError(f"no saved weights in {fit_dir}")
    theta = LR.load_weights(models.load_step(spark, f"{fit_dir}/weights", "epoch", last), WIDTH)
    return LR.score(_scored(points), theta)


# ---- both models -----------------------------------------------------------------------

def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes and logistic regression compared: each one's ranking quality and best decision threshold
    on the validation split, and how that threshold does on the test split. Both are fitted on the training
    split. A measure without the rows or labels that it needs is NULL."""
    out = run_dir(spark, "tune_thresholds")
    points, theta = _fit_logistic(spark, data_dir, "tune_thresholds", out=out)
    scored = _scored(points).where("label IN (0, 1)")
    bayes = NB.log_odds(scored, _bayes_model(spark, points, out))
    logistic = scored.select("point_id", "split", "label", dot(F.col("features"), theta).alias("score"))
    (bayes.withColumn("model", F.lit("bayes")).unionByName(logistic.withColumn("model", F.lit("logistic")))
     .write.parquet(f"{out}/scores"))
    scores = spark.read.parquet(f"{out}/scores")
    best_thresholds(_validation(scores), f"{out}/ranked").write.parquet(f"{out}/thresholds")
    thresholds = spark.read.parquet(f"{out}/thresholds")
    names = spark.createDataFrame([("bayes",), ("logistic",)], "model string")
    measured = measure_thresholds(scores.where("split = 'test'"), thresholds)
    return names.join(thresholds, "model", "left").join(measured, "model", "left")
