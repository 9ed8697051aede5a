"""Ego-network jobs: raw friend lists, profile flags and circle files to the vertex
and friendship tables of a property graph, their audits, and a CSV export that
loads back as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.operators import friends
from fjord.operators import graph as G
from fjord.session import run_dir
from fjord.sources import ego, models
from fjord.sources.tables import load


def _tables(spark: SparkSession, data_dir: str):
    return {name: load(spark, data_dir, name)
            for name in ("ego_edges", "ego_node_flags", "feature_names", "ego_circles")}


def read_feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per profile attribute: first position, width, value ids."""
    return ego.read_feature_dictionary(load(spark, data_dir, "feature_names"))


def read_node_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's flags as a 0/1 array with its width."""
    return ego.read_node_flags(load(spark, data_dir, "ego_node_flags"))


def read_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circle lines as name and member ids; circles without members dropped."""
    return ego.read_circles(load(spark, data_dir, "ego_circles"))


def decode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value id per profile attribute for every node."""
    t = _tables(spark, data_dir)
    return G.decode_attributes(t["ego_node_flags"], G.dictionary_blocks(t["feature_names"]))


def audit_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose flag count differs from the dictionary size."""
    t = _tables(spark, data_dir)
    return G.audit_feature_width(t["ego_node_flags"], t["feature_names"].count())


def audit_edge_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend pairs not listed exactly once in each direction."""
    return G.audit_edge_symmetry(load(spark, data_dir, "ego_edges"))


def _all_edges(t) -> DataFrame:
    return G.add_ego_edges(t["ego_edges"], t["ego_node_flags"])


def add_ego_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed edges plus each owner's edges to all its nodes, both ways; the edge
    list is exported as CSV with a from_id,to_id header."""
    out = run_dir(spark, "add_ego_edges")
    edges = _all_edges(_tables(spark, data_dir))
    edges.select("from_id", "to_id").write.mode("overwrite").option("header", True).csv(f"{out}/edges")
    return edges


def _friendships(t) -> DataFrame:
    return G.build_friendships(_all_edges(t), G.vertex_ids(t["ego_node_flags"]))


def build_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed friendships between known people; written as a table."""
    out = run_dir(spark, "build_friendships")
    path = f"{out}/friendships"
    _friendships(_tables(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _memberships(t) -> DataFrame:
    return G.explode_memberships(ego.read_circles(t["ego_circles"]), G.vertex_ids(t["ego_node_flags"]))


def explode_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per circle membership of a known person."""
    return _memberships(_tables(spark, data_dir))


def collect_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's circle names in file order ([] when none)."""
    t = _tables(spark, data_dir)
    return G.collect_circles(_memberships(t), G.vertex_ids(t["ego_node_flags"]))


def _vertices(t) -> DataFrame:
    attributes = G.decode_attributes(t["ego_node_flags"], G.dictionary_blocks(t["feature_names"]))
    circles = G.collect_circles(_memberships(t), G.vertex_ids(t["ego_node_flags"]))
    return G.build_vertices(attributes, circles)


def build_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person per node with its attribute values and circle names; written."""
    out = run_dir(spark, "build_vertices")
    path = f"{out}/vertices"
    _vertices(_tables(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_social_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph job: writes the vertex and friendship tables and returns, per
    table, its path and row count."""
    out = run_dir(spark, "build_social_graph")
    t = _tables(spark, data_dir)
    _vertices(t).write.mode("overwrite").parquet(f"{out}/vertices")
    _friendships(t).write.mode("overwrite").parquet(f"{out}/friendships")
    parts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), F.lit(f"{out}/{name}").alias("path"), "rows")
             for name in ("vertices", "friendships")]
    return parts[0].unionByName(parts[1])


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct friends, outgoing and incoming edges of every person."""
    t = _tables(spark, data_dir)
    return G.friend_counts(_friendships(t), G.vertex_ids(t["ego_node_flags"]))


def circle_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member tokens listed and distinct known people of every circle."""
    t = _tables(spark, data_dir)
    return G.circle_sizes(ego.read_circles(t["ego_circles"]), G.vertex_ids(t["ego_node_flags"]))


def ego_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network: people, friendships, circles, memberships and audit findings."""
    t = _tables(spark, data_dir)
    vertices = G.vertex_ids(t["ego_node_flags"])
    return G.network_summary(
        vertices, _friendships(t), ego.read_circles(t["ego_circles"]), _memberships(t),
        G.audit_feature_width(t["ego_node_flags"], t["feature_names"].count()),
        G.audit_edge_symmetry(t["ego_edges"]))


# ---- friendships beyond the lists ---------------------------------------------------

LABEL_ROUNDS = 10


def _saved_pairs(spark: SparkSession, t, out: str) -> DataFrame:
    friends.friend_pairs(t["ego_edges"], t["ego_node_flags"]).write.parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def suggest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """People you may know: for every person, the 10 who share the most friends with them."""
    t = _tables(spark, data_dir)
    return friends.suggest_friends(_saved_pairs(spark, t, run_dir(spark, "suggest_friends")), t["ego_node_flags"])


def find_communities(spark: SparkSession, data_dir: str, rounds: int = LABEL_ROUNDS) -> DataFrame:
    """Groups of close friends: everyone starts with a label of their own, and in each round all take
    the label of most of their friends at once. The labels are saved after every round."""
    out = run_dir(spark, "find_communities")
    t = _tables(spark, data_dir)
    people = G.vertex_ids(t["ego_node_flags"]).select("id")
    linked = friends.both_ways(_saved_pairs(spark, t, out))
    labels = linked.select("id", F.col("id").alias("label")).distinct()
    for number in range(1, rounds + 1):
        friends.label_round(linked, labels).write.parquet(models.step_path(out, "round", number))
        labels = models.load_step(spark, out, "round", number)
    alone = people.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    return friends.communities(alone)


def circle_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the members of each circle have in common, set against their whole network."""
    t = _tables(spark, data_dir)
    return friends.circle_traits(ego.read_circles(t["ego_circles"]), t["ego_node_flags"], t["feature_names"])


def match_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed circle, the community found from friendships that fits it best."""
    people = ego.distinct_nodes(load(spark, data_dir, "ego_node_flags"))
    return friends.match_circles(read_circles(spark, data_dir), people, find_communities(spark, data_dir))


def friend_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes friends have in common more often than any two people of the same network."""
    t = _tables(spark, data_dir)
    pairs = _saved_pairs(spark, t, run_dir(spark, "friend_similarity"))
    return friends.friend_similarity(pairs, t["ego_node_flags"], t["feature_names"])


# ---- text files ------------------------------------------------------------------------


def load_network_files(spark: SparkSession, folder: str, out: str) -> dict:
    """The tables that the graph jobs start from, loaded from the text files in ``folder`` and saved
    below ``out``: ego_edges from ``friends/<ego_id>.edges``, ego_node_flags from
    ``profiles/<ego_id>.flags`` and feature_names from ``dictionary``."""
    tables = {"ego_edges": ego.read_friend_files(spark, f"{folder}/friends"),
              "ego_node_flags": ego.read_profile_files(spark, f"{folder}/profiles"),
              "feature_names": ego.read_dictionary_file(spark, f"{folder}/dictionary")}
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return {name: load(spark, out, name) for name in tables}


# ---- CSV export and load -----------------------------------------------------------

# Circle names are free text: quotes inside them are doubled, and their spaces stay.
CIRCLE_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(t, out: str) -> None:
    """Per network, three CSV folders below ``out`` (partitioned by ego_id): edges
    with owner edges (header from_id,to_id), decoded attributes (header id,<names>),
    and circles (header circle_pos,circle,members) with members joined by spaces. A large
    network is spread over several files."""
    edges = _all_edges(t)
    (edges.repartitionByRange("ego_id", "from_id", "to_id").sortWithinPartitions("ego_id").write.mode("overwrite").partitionBy("ego_id")
     .option("header", True).csv(f"{out}/edges"))
    attributes = G.decode_attributes(t["ego_node_flags"], G.dictionary_blocks(t["feature_names"]))
    (attributes.withColumnRenamed("node_id", "id").repartitionByRange("ego_id", "id").sortWithinPartitions("ego_id", "id")
     .write.mode("overwrite").partitionBy("ego_id").option("header", True).csv(f"{out}/attributes"))
    circles = ego.read_circles(t["ego_circles"]).select(
        "ego_id", "circle_pos", "circle", F.array_join(F.col("members").cast("array<string>"), " ").alias("members"))
    (circles.repartitionByRange("ego_id", "circle_pos").sortWithinPartitions("ego_id", "circle_pos")
     .write.mode("overwrite").partitionBy("ego_id").options(**CIRCLE_CSV).csv(f"{out}/circles"))


def export_ego_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every network as CSV; returns (ego_id, file, rows) read back from the
    written files."""
    out = run_dir(spark, "export_ego_csv")
    export_csv(_tables(spark, data_dir), out)
    counts = []
    for kind, reader in (("edges", spark.read.option("header", True).csv),
                         ("attributes", spark.read.option("header", True).csv),
                         ("circles", spark.read.options(**CIRCLE_CSV).csv)):
        counts.append(reader(f"{out}/{kind}").groupBy("ego_id").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.col("ego_id").cast("bigint"), F.lit(kind).alias("file"), "rows"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_graph_csv(spark: SparkSession, folder: str, attribute_names: list[str]) -> dict:
    """Typed tables from an export: edges (ego_id, from_id, to_id), attributes (id,
    ego_id, attributes as int) and circles (ego_id, circle_pos, circle, members)."""
    edges = (spark.read.option("header", True).csv(f"{folder}/edges")
             .select(F.col("ego_id").cast("bigint"), F.col("from_id").try_cast("bigint").alias("from_id"),
                     F.col("to_id").try_cast("bigint").alias("to_id")))
    raw_attrs = spark.read.option("header", True).csv(f"{folder}/attributes")
    attributes = raw_attrs.select(F.col("id").try_cast("bigint").alias("id"), F.col("ego_id").cast("bigint"),
                                  *[F.col(n).try_cast("int").alias(n) for n in attribute_names])
    members = F.transform(F.split("members", " "), lambda m: m.try_cast("bigint"))
    circles = (spark.read.options(**CIRCLE_CSV).csv(f"{folder}/circles")
               .select(F.col("ego_id").cast("bigint"), F.col("circle_pos").cast("int"), "circle",
                       F.coalesce(F.array_compact(members), F.array().cast("array<bigint>")).alias("members")))
    return {"edges": edges, "attributes": attributes, "circles": circles}


def read_graph_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the networks as CSV, load the files back as typed tables and rebuild
    the vertex table from them: id, ego_id, attributes and circle names."""
    out = run_dir(spark, "read_graph_csv")
    t = _tables(spark, data_dir)
    export_csv(t, out)
    names = [name for name, _ in G.dictionary_blocks(t["feature_names"])]
    loaded = load_graph_csv(spark, out, names)
    ids = loaded["attributes"].select("id", "ego_id")
    memberships = (loaded["circles"].select("ego_id", "circle_pos", "circle", F.explode("members").alias("member"))
                   .join(ids.select(F.col("id").alias("member")), "member", "left_semi"))
    circles = G.collect_circles(memberships, ids)
    return G.build_vertices(loaded["attributes"].withColumnRenamed("id", "node_id"), circles)
