"""Vector-line parsing and the k-means jobs.

Valid points are parsed once and saved as a Parquet table in the job folder, so each
of the fixed rounds is a narrow columnar scan plus one map-side-combined aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.operators import clustering as KM
from fjord.session import run_dir
from fjord.sources import models
from fjord.sources.points import WIDTH, line_audit, parse_labeled_points, parse_points, split_vector_lines
from fjord.sources.tables import load
from fjord.sources.text_files import numbered_lines

RANDOM_START_SEED = 2020


def _report_rejected(raw: DataFrame, out: str, labelled: bool) -> None:
    """Save (point_id, reason) of the lines that are not vectors."""
    split_vector_lines(raw.select("point_id", "line"), WIDTH, labelled)[1].write.parquet(f"{out}/rejected")


def read_points(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Valid unlabelled vector lines as (point_id, features). The other lines are saved with their
    reasons below ``out``/rejected."""
    raw = load(spark, data_dir, "points")
    _report_rejected(raw, out or run_dir(spark, "read_points"), labelled=False)
    return parse_points(raw, WIDTH)


def read_labeled_points(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Valid labelled vector lines as (point_id, split, features, label). The other lines are saved
    with their reasons below ``out``/rejected."""
    raw = load(spark, data_dir, "labeled_points")
    _report_rejected(raw, out or run_dir(spark, "read_labeled_points"), labelled=True)
    return parse_labeled_points(raw, WIDTH)


def point_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed vector line of both point tables with its first problem."""
    return line_audit(load(spark, data_dir, "points"), load(spark, data_dir, "labeled_points"), WIDTH)


def read_vector_lines(spark: SparkSession, files: dict[str, bool], folder: str, out: str | None = None) -> DataFrame:
    """(source, line_number, features, label) for every valid vector line of the text ``files`` in
    ``folder``: each file's name, and whether its lines end in a label. Files without keys are matched
    with their predictions by line number. Invalid lines are saved below ``out``/rejected as (source,
    line_number, reason)."""
    out = out or run_dir(spark, "read_vector_lines")
    vectors = []
    for name, labelled in files.items():
        lines = numbered_lines(spark, f"{folder}/{name}").select(F.lit(name).alias("source"), "line_number", "line")
        valid, rejected = split_vector_lines(lines, WIDTH, labelled)
        rejected.write.mode("append").parquet(f"{out}/rejected")
        vectors.append(valid)
    return reduce(DataFrame.unionByName, vectors)


def saved_points(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Valid points, parsed once and saved below ``out``."""
    path = f"{out}/points"
    parse_points(load(spark, data_dir, "points"), WIDTH).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest starting centroid and squared distance."""
    points = parse_points(load(spark, data_dir, "points"), WIDTH)
    return KM.assign(points, KM.first_centers(points, KM.K))


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd round from the starting centroids."""
    out = run_dir(spark, "kmeans_update")
    points = saved_points(spark, data_dir, out)
    return KM.fit(spark, points, KM.first_centers(points, KM.K), rounds=1, width=WIDTH)


def fit_model(spark: SparkSession, points: DataFrame, out: str, centers=None,
              history: list | None = None) -> DataFrame:
    centers = centers if centers is not None else KM.first_centers(points, KM.K)
    return KM.fit(spark, points, centers, rounds=KM.ROUNDS, model_dir=f"{out}/model",
                  width=WIDTH, history=history)


def kmeans_fit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """k-means with k = 20 by 20 rounds from the 20 lowest-id points; the model is
    saved after every round."""
    out = out or run_dir(spark, "kmeans_fit")
    return fit_model(spark, saved_points(spark, data_dir, out), out)


def write_labels(labels: DataFrame, path: str, column: str) -> None:
    """One label per line in point_id order (part files follow that order)."""
    labels.orderBy("point_id").select(F.col(column).cast("string")).write.mode("overwrite").text(path)


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means, then label every valid point with its final cluster."""
    out = run_dir(spark, "cluster_points")
    points = saved_points(spark, data_dir, out)
    model = fit_model(spark, points, out)
    labels = KM.assign(points, KM.load_centers(model)).select("point_id", "cluster")
    write_labels(labels, f"{out}/labels", "cluster")
    return labels


def kmeans_cost_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid count and total squared distance of the model after each round."""
    out = run_dir(spark, "kmeans_cost_by_round")
    points = saved_points(spark, data_dir, out)
    history: list = []
    model = fit_model(spark, points, out, history=history)
    final = KM.load_centers(model)
    history.append((KM.ROUNDS, len(final), KM.model_cost(points, final)))
    return spark.createDataFrame(history, "round int, k int, cost double")


def score_with_saved_centroids(spark: SparkSession, data_dir: str, fit_dir: str) -> DataFrame:
    """Label points with the last centroid table that ``kmeans_fit`` saved in ``fit_dir``,
    matched by cluster number. Nothing is fitted."""
    points = saved_points(spark, data_dir, run_dir(spark, "score_with_saved_centroids"))
    last = models.last_step(spark, f"{fit_dir}/model", "round")
    if last is None:
        raise ValueError(f"no saved centroids in {fit_dir}")
    return KM.assign(points, KM.load_centers(models.load_step(spark, f"{fit_dir}/model", "round", last)))


def kmeans_fit_random_start(spark: SparkSession, data_dir: str,
                            seed: int = RANDOM_START_SEED) -> DataFrame:
    """k-means from a random start: 20 centroids drawn uniformly from [-5, 5) per
    dimension, 20 rounds, then labels for every point."""
    out = run_dir(spark, "kmeans_fit_random_start")
    points = saved_points(spark, data_dir, out)
    centers = KM.random_centers(KM.K, WIDTH, seed)
    model = fit_model(spark, points, out, centers=centers)
    centers = KM.load_centers(model)
    if not centers:
        return points.select("point_id", F.lit(None).cast("int").alias("cluster"))
    return KM.assign(points, centers).select("point_id", "cluster")


def kmeans_compare_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 15, 20)) -> DataFrame:
    """Cost and separation of k-means for several k, to choose the number of clusters. All models are
    fitted together, from the points with the lowest ids."""
    points = saved_points(spark, data_dir, run_dir(spark, "kmeans_compare_k"))
    first = KM.first_centers(points, max(ks))
    return spark.createDataFrame(KM.compare(points, {k: first[:k] for k in ks}),
                                 "k int, clusters int, cost double, silhouette double")


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the fitted clusters: per final cluster, its points and the mean and
    largest squared distance of its points to the centroid."""
    out = run_dir(spark, "kmeans_cluster_profile")
    points = saved_points(spark, data_dir, out)
    model = fit_model(spark, points, out)
    labels = KM.assign(points, KM.load_centers(model))
    return (labels.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("points"), F.avg("distance").alias("mean_distance"),
                 F.max("distance").alias("max_distance")))
