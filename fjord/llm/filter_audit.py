"""What each of several document filters removes, in every order in which they can be applied.

Each filter is a relation: the ids of the documents that fail it. Joins with these relations, left
semi for the documents that fail and left anti for those that don't, split the corpus step by step
into groups that fail the same filters. What survives the first filters of an order, what its next
filter removes, and what that one would have removed had it come earlier are then sums over a few
groups, exact for all orders alike.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, saved, text_slices

SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(128, 192))   # UTF-8 bytes inside a code point
# The rules of ``failing_documents``.
RULES = "ABCDE"


def _broken_rules(text: bytes) -> list[bool]:
    """Whether a text has under 50 words, under 65 % distinct words, over 5 % capitals, a symbol."""
    words = text.split()
    length = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * length,
            len(text.translate(None, SYMBOLS)) < len(text)]


def failing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """For each of five rules, the ids (``id``) of the documents that break it: A, under 50 words;
    B, fewer than 65 % of the words distinct; C, over 5 % of the characters capitals (A-Z); D, any of
    ``SYMBOLS``; E, a copy of the text of a document with a smaller id.

    A null text is empty. Rows that share an id break what any of them breaks, but are no copies of
    each other; a row without an id breaks nothing.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            broken = [_broken_rules(t or b"") for t in rows.column(1).to_pylist()]
            flags = [pa.array([b[i] for b in broken], pa.bool_()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *flags], names=["id", *RULES[:4]])

    folder = new_folder(docs.sparkSession, "failing")
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    judged = saved(docs.select("id", F.col("text").cast("binary")).mapInArrow(judge, "id long, A boolean, B boolean, C boolean, D boolean"),
                   f"{folder}/rules")
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    first = docs.groupBy(F.unhex(text).alias("text")).agg(F.min("id").alias("id")).select("id")
    copies = docs.select("id").join(first.hint("merge"), "id", "left_anti")
    return {rule: judged.where(rule).select("id") for rule in RULES[:4]} | {"E": saved(copies, f"{folder}/copies")}


def _split(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with the column ``name``: whether ``ids`` has the id."""
    ids = ids.select(F.col("id")).where("id is not null").distinct().hint("merge")
    return (docs.join(ids, "id", "left_semi").withColumn(name, F.lit(True))
            .union(docs.join(ids, "id", "left_anti").withColumn(name, F.lit(False))))


def _orders(filters: list[str]) -> Column:
    """Every step of every order: filter_order, step, own (its filter's number) and earlier (numbers)."""
    steps = [{"filter_order": "".join(filters[i] for i in order), "step": at + 1, "own": order[at], "earlier": order[:at]}
             for order in permutations(range(len(filters))) for at in range(len(order))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier array<int>>>")


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], losses: dict[str, DataFrame],
                  part_col: str = "part", id_col: str = "doc_id") -> DataFrame:
    """For every value of ``part_col``, every order of the filters and every step of it, a row: part,
    filter_order (the filters' names in a row), step, filter, and counts of the part's documents:

    * ``kept`` after this step and ``removed`` by it;
    * ``redundant``: they fail this filter too, but an earlier one removed them;
    * ``unique_fails``: they fail this filter alone;
    * one count for each of ``losses``, of the removed documents whose ids it lists;
    * ``shapley``: what this filter removes, summed over all orders.

    ``failing`` has up to seven filters with names of one character, and each one's ids (``id``).
    Every row of ``docs`` counts, also where ids repeat; one without an id fails nothing. A null part
    is a part of its own. Without documents there are no rows.
    """
    filters = list(failing)
    folder = new_folder(docs.sparkSession, "filter_audit")
    groups = docs.select(F.col(id_col).cast("long").alias("id"), F.col(part_col).alias("part"))
    marks = [(f"_f{i}", ids) for i, ids in enumerate(failing.values())] + [(f"_l{i}", ids) for i, ids in enumerate(losses.values())]
    for name, ids in marks:
        groups = saved(_split(groups, ids, name), f"{folder}/{name}")

    names = [name for name, _ in marks]
    same = groups.groupBy("part", *names).agg(F.count("*").alias("n"))
    parts = same.groupBy("part").agg(F.collect_list(F.struct(
        F.array(*names[:len(filters)]).alias("fails"), F.array(*names[len(filters):]).alias("lost"), "n")).alias("groups"))
    orders = math.factorial(len(filters))

    def count(which) -> Column:
        return F.aggregate(F.filter("groups", which), F.lit(0).cast("long"), lambda total, g: total + g["n"])

    def fails(g: Column) -> Column:
        return F.get(g["fails"], F.col("own"))

    def gone(g: Column) -> Column:   # removed by an earlier step
        return F.exists("earlier", lambda i: F.get(g["fails"], i))

    def share(g: Column) -> Column:
        """In how many orders a document's filter comes first of those that it fails."""
        return F.lit(orders) / F.size(F.filter(g["fails"], lambda x: x))

    def costs(number: int):
        return lambda g: fails(g) & ~gone(g) & F.get(g["lost"], F.lit(number))

    return parts.select("part", "groups", F.inline(_orders(filters))).select(
        "part", "filter_order", "step", F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
        count(lambda g: ~fails(g) & ~gone(g)).alias("kept"),
        count(lambda g: fails(g) & ~gone(g)).alias("removed"),
        count(lambda g: fails(g) & gone(g)).alias("redundant"),
        count(lambda g: fails(g) & (F.size(F.filter(g["fails"], lambda x: x)) == 1)).alias("unique_fails"),
        *[count(costs(i)).alias(name) for i, name in enumerate(losses)],
        F.aggregate(F.filter("groups", fails), F.lit(0.0), lambda total, g: total + g["n"] * share(g)).cast("long").alias("shapley"))
