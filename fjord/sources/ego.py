"""Ego-network inputs: the flag dictionary, per-node flag strings and circle lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.numbers import strip_ws
from fjord.sources.text_files import numbered_lines, owner_id

_INTEGER = r"^[+-]?[0-9]+$"


def whitespace_tokens(text: Column) -> Column:
    """Tokens of text split on runs of white space, ends ignored; '' gives []."""
    stripped = strip_ws(text)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")) \
            .otherwise(F.split(stripped, r"\s+"))


def read_feature_dictionary(feature_names: DataFrame) -> DataFrame:
    """One row per attribute name: first_pos, width and value ids in position order."""
    return (
        feature_names.groupBy("name")
        .agg(F.min("pos").alias("first_pos"),
             F.count(F.lit(1)).cast("int").alias("width"),
             F.array_sort(F.collect_list(F.struct("pos", "value_id"))).alias("entries"))
        .select("name", "first_pos", "width", F.col("entries.value_id").alias("value_ids"))
    )


def distinct_nodes(node_flags: DataFrame) -> DataFrame:
    """One flags row per node_id (rows of one node are identical copies)."""
    return node_flags.dropDuplicates(["node_id"])


def read_node_flags(node_flags: DataFrame) -> DataFrame:
    """(node_id, ego_id, width, bits): 0 for a '0' token, 1 for any other token."""
    tokens = whitespace_tokens(F.col("flags"))
    return distinct_nodes(node_flags).select(
        "node_id", "ego_id", F.size(tokens).cast("int").alias("width"),
        F.transform(tokens, lambda t: F.when(t == F.lit("0"), F.lit(0)).otherwise(F.lit(1))).alias("bits"))


def read_circles(circles: DataFrame) -> DataFrame:
    """(ego_id, circle_pos, circle, members) of circle lines with at least one
    integer member token; tokens are split on runs of tabs and spaces."""
    stripped = strip_ws(F.col("line"))
    tokens = F.split(stripped, r"[ \t]+")
    members = F.transform(
        F.filter(F.slice(tokens, 2, 1 << 30), lambda t: t.rlike(_INTEGER)),
        lambda t: t.try_cast("bigint"))
    parsed = circles.dropDuplicates(["ego_id", "circle_pos"]).select(
        "ego_id", "circle_pos",
        F.get(tokens, 0).alias("circle"),
        F.filter(members, lambda m: m.isNotNull()).alias("members"),
    )
    return parsed.filter(F.size("members") > 0)


# Network files: each owner has files named after their id, as 107.edges. None has a header.


def _owned_lines(spark: SparkSession, path: str) -> DataFrame:
    """(ego_id, tokens) for every line with text of the files at ``path``."""
    return (spark.read.text(path).select(owner_id(F.col("_metadata.file_name")).alias("ego_id"),
                                         whitespace_tokens(F.col("value")).alias("tokens"))
            .where(F.size("tokens") > 0))


def read_friend_files(spark: SparkSession, path: str) -> DataFrame:
    """(ego_id, from_id, to_id) for every line "from_id to_id" of the friend files at ``path``;
    repeats are kept. An id that isn't an integer is NULL."""
    ids = [F.get("tokens", i).try_cast("bigint").alias(name) for i, name in enumerate(("from_id", "to_id"))]
    return _owned_lines(spark, path).select("ego_id", *ids)


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """(node_id, ego_id, flags) for every line "node_id flag flag ..." of the profile files."""
    return _owned_lines(spark, path).select(
        F.get("tokens", 0).try_cast("bigint").alias("node_id"), "ego_id",
        F.array_join(F.slice("tokens", 2, 1 << 30), " ").alias("flags"))


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """(pos, name, value_id) for every line "pos name value_id"."""
    tokens = F.split(strip_ws(F.col("value")), r"\s+")
    return spark.read.text(path).where(F.trim("value") != "").select(
        F.get(tokens, 0).try_cast("int").alias("pos"), F.get(tokens, 1).alias("name"),
        F.get(tokens, 2).try_cast("int").alias("value_id"))


def read_circle_files(spark: SparkSession, path: str) -> DataFrame:
    """(ego_id, circle_pos, circle, members) from the circle files at ``path``, as
    :func:`read_circles` reads their lines; circle_pos is the line's number in its file."""
    lines = numbered_lines(spark, path, each_file=True)
    return read_circles(lines.select(owner_id(F.col("file")).alias("ego_id"),
                                     F.col("line_number").cast("int").alias("circle_pos"), "line"))
