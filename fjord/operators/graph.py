"""Ego-network preparation: decoded attributes, audits, and the vertex and edge
tables of the friendship property graph.

Vertices are node ids; edges are directed friendships. All joins are keyed by node
id. Lookups against the vertex set broadcast it only when its size is checked to be
small; otherwise they shuffle, and adaptive execution splits the partitions of hot
nodes (an owner is an endpoint of every owner edge of its network).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.operators.joins import broadcast_if_small
from fjord.sources.ego import distinct_nodes, whitespace_tokens

RELATIONSHIP = "Be_Friend_With"


def dictionary_blocks(feature_names: DataFrame) -> list[tuple[str, list[tuple[int, int]]]]:
    """(attribute, [(pos, value_id) by pos]) per attribute, ordered by first position.
    The dictionary is as long as the flag text of a single node."""
    blocks: dict[str, list[tuple[int, int]]] = {}
    for r in feature_names.select("name", "pos", "value_id").collect():
        blocks.setdefault(r["name"], []).append((int(r["pos"]), int(r["value_id"])))
    ordered = [(name, sorted(entries)) for name, entries in blocks.items()]
    return sorted(ordered, key=lambda item: item[1][0][0])


def decode_attributes(node_flags: DataFrame, blocks) -> DataFrame:
    """(node_id, ego_id, one int column per attribute). An attribute's value is the
    value id at its highest set position, or at its lowest position when none is set.
    A position is set when its token exists and is not '0'.

    Each attribute is one array expression over its own positions, so the plan stays
    small however many positions the dictionary has."""
    columns = []
    for name, entries in blocks:
        positions = F.array(*[F.lit(p) for p, _ in entries])
        values = F.array(*[F.lit(v) for _, v in entries])
        is_set = F.transform(positions, lambda p: F.coalesce(F.get(F.col("tokens"), p) != F.lit("0"),
                                                            F.lit(False)))
        from_end = F.array_position(F.reverse(is_set), True)  # 1-based from the end; 0 if none
        value = F.when(from_end > 0, F.element_at(values, (F.lit(len(entries) + 1) - from_end).cast("int"))) \
                 .otherwise(F.lit(entries[0][1]))
        columns.append(value.cast("int").alias(name))
    tokens = whitespace_tokens(F.col("flags")).alias("tokens")
    return distinct_nodes(node_flags).select("node_id", "ego_id", tokens).select("node_id", "ego_id", *columns)


def audit_feature_width(node_flags: DataFrame, expected_width: int) -> DataFrame:
    """(node_id, ego_id, width) of nodes whose flag count differs from the dictionary."""
    width = F.size(whitespace_tokens(F.col("flags"))).cast("int")
    return (distinct_nodes(node_flags).select("node_id", "ego_id", width.alias("width"))
            .filter(F.col("width") != F.lit(expected_width)))


def audit_edge_symmetry(edges: DataFrame) -> DataFrame:
    """Pairs per network not listed exactly once in each direction (self-loops always)."""
    a = F.least("from_id", "to_id")
    b = F.greatest("from_id", "to_id")
    counts = edges.groupBy("ego_id", a.alias("node_a"), b.alias("node_b")).agg(
        F.count_if(F.col("from_id") <= F.col("to_id")).cast("bigint").alias("forward"),
        F.count_if(F.col("from_id") >= F.col("to_id")).cast("bigint").alias("backward"),
    )
    return counts.filter((F.col("forward") != 1) | (F.col("backward") != 1)
                         | (F.col("node_a") == F.col("node_b")))


def vertex_ids(node_flags: DataFrame) -> DataFrame:
    """(id, ego_id): one row per node of the flags table."""
    return distinct_nodes(node_flags).select(F.col("node_id").alias("id"), "ego_id")


def add_ego_edges(edges: DataFrame, node_flags: DataFrame) -> DataFrame:
    """Listed edges unchanged, plus (e, e, v) and (e, v, e) for every node v ≠ e of
    each network e."""
    members = (node_flags.select("ego_id", "node_id").distinct()
               .filter(F.col("node_id") != F.col("ego_id")))
    both_ways = F.array(
        F.struct(F.col("ego_id").alias("from_id"), F.col("node_id").alias("to_id")),
        F.struct(F.col("node_id").alias("from_id"), F.col("ego_id").alias("to_id")),
    )
    owner = members.select("ego_id", F.inline(both_ways))
    return edges.select("ego_id", "from_id", "to_id").unionByName(owner)


def build_friendships(all_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(src, dst, relationship): distinct directed edges whose ends are both vertices."""
    ids = broadcast_if_small(vertices.select("id"))
    pairs = all_edges.select(F.col("from_id").alias("src"), F.col("to_id").alias("dst")).distinct()
    known = (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                  .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return known.select("src", "dst", F.lit(RELATIONSHIP).alias("relationship"))


def explode_memberships(circles: DataFrame, vertices: DataFrame) -> DataFrame:
    """(ego_id, circle_pos, circle, member) per member token naming a known vertex."""
    ids = broadcast_if_small(vertices.select(F.col("id").alias("member")))
    exploded = circles.select("ego_id", "circle_pos", "circle", F.explode("members").alias("member"))
    return exploded.join(ids, "member", "left_semi").select("ego_id", "circle_pos", "circle", "member")


def collect_circles(memberships: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, circle): each vertex's circle names in (ego_id, circle_pos) order, [] if none."""
    lists = (memberships.groupBy(F.col("member").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("ego_id", "circle_pos", "circle"))).alias("c"))
             .select("id", F.col("c.circle").alias("circle")))
    return (vertices.select("id").join(lists, "id", "left")
            .select("id", F.coalesce("circle", F.array().cast("array<string>")).alias("circle")))


def build_vertices(attributes: DataFrame, circle_lists: DataFrame) -> DataFrame:
    """(id, ego_id, attributes..., circle): the property graph's vertex table."""
    attrs = attributes.withColumnRenamed("node_id", "id")
    return attrs.join(circle_lists, "id", "left").withColumn(
        "circle", F.coalesce("circle", F.array().cast("array<string>")))


def friend_counts(friendships: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, ego_id, friends, outgoing, incoming) over distinct non-loop edges."""
    edges = friendships.filter(F.col("src") != F.col("dst"))
    directed = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other"),
                 F.lit(1).alias("out"), F.lit(0).alias("inc")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other"),
                 F.lit(0).alias("out"), F.lit(1).alias("inc")),
    )))
    per_pair = directed.groupBy("id", "other").agg(F.max("out").alias("out"), F.max("inc").alias("inc"))
    per_vertex = per_pair.groupBy("id").agg(
        F.count(F.lit(1)).alias("friends"), F.sum("out").cast("bigint").alias("outgoing"),
        F.sum("inc").cast("bigint").alias("incoming"))
    joined = vertices.select("id", "ego_id").join(per_vertex, "id", "left")
    return joined.select("id", "ego_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                           for c in ("friends", "outgoing", "incoming")])


def circle_sizes(circles: DataFrame, vertices: DataFrame) -> DataFrame:
    """(ego_id, circle_pos, circle, listed, members): member tokens listed, and distinct
    members that are known vertices."""
    listed = circles.select("ego_id", "circle_pos", "circle",
                            F.size("members").cast("bigint").alias("listed"))
    known = (explode_memberships(circles, vertices)
             .groupBy("ego_id", "circle_pos").agg(F.count_distinct("member").alias("members")))
    return (listed.join(known, ["ego_id", "circle_pos"], "left")
            .select("ego_id", "circle_pos", "circle", "listed",
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def network_summary(vertices: DataFrame, friendships: DataFrame, circles: DataFrame,
                    memberships: DataFrame, bad_width: DataFrame, asymmetric: DataFrame) -> DataFrame:
    """Per network of the flags table: vertices, friendships (by the source's
    network), circles, memberships and the counts of both audits' findings."""
    egos = vertices.groupBy("ego_id").agg(F.count(F.lit(1)).alias("vertices"))
    src_ego = vertices.select(F.col("id").alias("src"), "ego_id")
    parts = [
        friendships.join(src_ego, "src").groupBy("ego_id").agg(F.count(F.lit(1)).alias("friendships")),
        circles.groupBy("ego_id").agg(F.count(F.lit(1)).alias("circles")),
        memberships.groupBy("ego_id").agg(F.count(F.lit(1)).alias("memberships")),
        bad_width.groupBy("ego_id").agg(F.count(F.lit(1)).alias("bad_width")),
        asymmetric.groupBy("ego_id").agg(F.count(F.lit(1)).alias("asymmetric_pairs")),
    ]
    out = egos
    for p in parts:
        out = out.join(p, "ego_id", "left")
    names = ["vertices", "friendships", "circles", "memberships", "bad_width", "asymmetric_pairs"]
    return out.select("ego_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
