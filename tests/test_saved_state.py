"""Jobs that continue from, or read, what an earlier call saved."""

import pytest

from fjord.plans import classification, clustering, graph, incremental
from fjord.sources import models
from fjord.sources.tables import load
from fjord.streaming import merge


def by_id(df):
    return {r.review_id: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_merge_stops_resumes_and_reapplies(spark, tables, tmp_path_factory, monkeypatch):
    table, days = str(tmp_path_factory.mktemp("merge") / "reviews"), 400
    records = load(spark, tables, "review_records")
    latest = {}
    for r in records.collect():
        if r.review_id is not None:
            version = (r.received_at, r.record_id)
            latest[r.review_id] = max(latest.get(r.review_id, version), version)
    staging = str(tmp_path_factory.mktemp("staging"))
    merge.apply_batches(records, f"{staging}/1", table, days, at_most=2)
    first = models.saved_steps(spark, table, "batch")
    assert len(first) == 2 and len(by_id(merge.current_table(records, table))) < len(latest)
    applied = []
    real = merge.apply_batch
    monkeypatch.setattr(merge, "apply_batch", lambda rows, to, batch: (applied.append(batch), real(rows, to, batch)))
    merge.apply_batches(records, f"{staging}/2", table, days)
    assert applied and not set(applied) & set(first)
    whole = by_id(merge.current_table(records, table))
    assert {k: (v["received_at"], v["record_id"]) for k, v in whole.items()} == latest
    again = records.where(merge.utc_day() / days >= first[0]).where(merge.utc_day() / days < first[0] + 1)
    real(merge.parse_reviews(again), table, first[0])
    assert by_id(merge.current_table(records, table)) == whole


def test_merge_adds_late_records_to_a_committed_batch(spark, tables, tmp_path_factory):
    table, staging = (str(tmp_path_factory.mktemp("late") / name) for name in ("reviews", "staging"))
    records = load(spark, tables, "review_records")
    early = records.where(merge.utc_day() % 30 < 5)
    merge.apply_batches(early, f"{staging}/1", table, 400)
    merge.apply_batches(records.where(merge.utc_day() % 30 >= 5), f"{staging}/2", table, 400)
    expected = merge.latest(merge.parse_reviews(records.where("review_id is not null")))
    assert by_id(merge.current_table(records, table)) == by_id(expected)


def test_merge_goes_day_by_day(spark, tables, tmp_path_factory):
    table = str(tmp_path_factory.mktemp("days") / "reviews")
    incremental.merge_review_batches(spark, tables, table, days_per_batch=1, at_most=3)
    days = load(spark, tables, "review_records").where("review_id is not null").select(merge.utc_day()).distinct()
    assert models.saved_steps(spark, table, "batch") == sorted(r[0] for r in days.collect())[:3]


def test_scoring_reads_a_saved_model(spark, tables, tmp_path_factory, monkeypatch):
    out = str(tmp_path_factory.mktemp("fit"))
    centers = clustering.KM.load_centers(clustering.kmeans_fit(spark, tables, out))
    classification.bayes_fit(spark, tables, out + "/bayes")
    classification.logistic_fit(spark, tables, out + "/logistic")

    def no_fit(*_, **__):
        raise AssertionError("scoring must not fit")

    monkeypatch.setattr(clustering, "fit_model", no_fit)
    monkeypatch.setattr(classification, "_bayes_model", no_fit)
    monkeypatch.setattr(classification, "_fit_logistic", no_fit)
    points = {r.point_id: r.features for r in clustering.read_points(spark, tables).collect()}
    for r in clustering.score_with_saved_centroids(spark, tables, out).collect():
        squares = [sum((x - y) ** 2 for x, y in zip(points[r.point_id], center)) for center in centers]
        assert squares[r.cluster] == pytest.approx(min(squares))
    assert classification.score_with_saved_bayes_model(spark, tables, out + "/bayes").count() > 0
    assert classification.score_with_saved_weights(spark, tables, out + "/logistic").count() > 0
    with pytest.raises(ValueError):
        clustering.score_with_saved_centroids(spark, tables, out + "/none")


def test_circle_names_survive_the_csv_files(spark, tables, tmp_path_factory):
    names = ["family,old", 'the "b" team', "plain", "x\\y,"]
    # circle lines made up for this test
    lines = [(1, i, f"{n.replace(' ', chr(160))}\t1 2") for i, n in enumerate(names)]
    t = {name: load(spark, tables, name) for name in ("ego_edges", "ego_node_flags", "feature_names")}
    t["ego_circles"] = spark.createDataFrame(lines, "ego_id long, circle_pos int, line string")
    out = str(tmp_path_factory.mktemp("csv"))
    graph.export_csv(t, out)
    found = graph.load_graph_csv(spark, out, [])["circles"].orderBy("circle_pos").collect()
    assert [(r.ego_id, r.circle_pos, r.circle, r.members) for r in found] == [
        (1, i, n.replace(" ", chr(160)), [1, 2]) for i, n in enumerate(names)]
