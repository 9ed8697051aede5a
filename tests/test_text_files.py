"""Text files read back with their line numbers, owners and fields, from files of several splits.
All lines are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fjord.plans import clustering, graph, reviews
from fjord.session import run_dir
from fjord.sources import ego, text_files
from fjord.sources.reviews import read_review_lines, write_review_lines

NUMBERS = ",".join(["0.5"] * 20)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, small_splits):
    lines = [f"line {i} " + "x" * (i % 40) if i % 7 else "" for i in range(500)]
    folder = tmp_path / "parts"
    folder.mkdir()
    for name, part in (("part-9.txt", lines[:200]), ("part-10.txt", lines[200:201]), ("part-11.txt", []), ("part-12.txt", lines[201:])):
        (folder / name).write_text("".join(f"{x}\n" for x in part))
    found = text_files.numbered_lines(spark, str(folder))
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 10
    assert [(r.line_number, r.line) for r in found.orderBy("line_number").collect()] == list(enumerate(lines))
    each = text_files.numbered_lines(spark, str(folder), each_file=True).where("file like '%part-12%'").orderBy("line_number")
    assert [r.line for r in each.collect()] == lines[201:]


def test_vector_lines_are_numbered_and_rejected_ones_reported(spark, tmp_path, small_splits):
    (tmp_path / "a").write_text(f"{NUMBERS}\n\n{NUMBERS},7\n {NUMBERS}\n" + f"{NUMBERS}\n" * 20)
    (tmp_path / "b").write_text(f"{NUMBERS}\n{NUMBERS}, 1\n{NUMBERS},x\n")
    out = run_dir(spark, "test")
    found = clustering.read_vector_lines(spark, {"a": False, "b": True}, str(tmp_path), out).collect()
    assert sorted((r.source, r.line_number, r.label) for r in found) == (
        [("a", 0, None), *[("a", i, None) for i in range(3, 24)], ("b", 1, 1)])
    assert all(r.features == [0.5] * 20 for r in found)
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert sorted(map(tuple, rejected)) == [("a", 1, "empty"), ("a", 2, "width"), ("b", 0, "width"), ("b", 2, "label")]


def test_review_lines_with_any_number_of_fields(spark, tmp_path):
    (tmp_path / "lines").write_text('RV1|9.5|57|1|March 5,2018|50°F|"77"|U1|2000/1/2|Öst "x|Clerk\\|5\nRV2\n\n|||||||||||-1\nRV3' + "|a" * 30000)
    rows = sorted(read_review_lines(spark, str(tmp_path / "lines")).collect(), key=lambda r: r.review_id or "")
    assert [r.review_id for r in rows] == [None, "RV1", "RV2", "RV3"]
    assert rows[0].user_income is None and set(rows[2][1:]) == {None} and rows[3].user_id == "a"
    first = rows[1]
    assert (first.longitude, str(first.review_date), first.temperature, first.rating) == (9.5, "2018-03-05", 10.0, None)
    assert (first.user_nationality, first.user_career, first.user_income) == ('öst "x', "clerk\\", 5.0)


def test_written_reviews_load_back(spark, data_root):
    clean = reviews.clean_reviews(spark, f"{data_root}/sf0.01")
    lines = reviews.review_lines(clean)
    path = f"{run_dir(spark, 'test')}/lines"
    write_review_lines(lines, path)
    written = sorted(r.value for r in spark.read.text(path).collect())
    assert written == sorted(r.line for r in lines.collect()) and len(written) == clean.count()
    loaded = read_review_lines(spark, path)
    exact = ["review_id", "review_date", "user_id", "user_birthday", "user_nationality", "user_career"]
    assert loaded.select(exact).exceptAll(clean.select(exact)).count() == 0
    means = [[F.avg(F.round(c, 2)) for c in ("longitude", "rating", "temperature")]] * 2
    a, b = (df.agg(*m).first() for df, m in zip((loaded, clean), means))
    assert tuple(a) == pytest.approx(tuple(b), abs=0.01)


def test_network_files_take_their_owner_from_the_name(spark, tmp_path):
    for folder, files in {"friends": {"7.edges": "1 2\n2 1\n2 1\n3 3\n", "12.edges": "\n1 99\n"},
                          "profiles": {"7.flags": "1 0 1 0\n2 1 1 1\n", "12.flags": "12 0 0 0"},
                          "circles": {"7.circles": "friends\t1 2 2 x\n\nempty\nwork 3\n"}}.items():
        (tmp_path / folder).mkdir()
        for name, text in files.items():
            (tmp_path / folder / name).write_text(text)
    (tmp_path / "dictionary").write_text("0 job 5\n1 job 6\n2 town 9\n")
    tables = graph.load_network_files(spark, str(tmp_path), run_dir(spark, "test"))
    assert sorted(map(tuple, tables["ego_edges"].collect())) == [(7, 1, 2), (7, 2, 1), (7, 2, 1), (7, 3, 3), (12, 1, 99)]
    assert sorted(map(tuple, tables["ego_node_flags"].collect())) == [(1, 7, "0 1 0"), (2, 7, "1 1 1"), (12, 12, "0 0 0")]
    assert sorted(map(tuple, tables["feature_names"].collect())) == [(0, "job", 5), (1, "job", 6), (2, "town", 9)]
    circles = ego.read_circle_files(spark, str(tmp_path / "circles")).collect()
    assert sorted(map(tuple, circles)) == [(7, 0, "friends", [1, 2, 2]), (7, 3, "work", [3])]
