"""Who could be friends, who belong together, and what circles have in common.

Friendships are undirected pairs of known people. Someone with very many friends (a hub) is a friend
in common of all pairs of them; their list is cut into blocks, and each pair of blocks is a task's
work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.operators.graph import vertex_ids
from fjord.operators.joins import broadcast_if_small
from fjord.sources.ego import distinct_nodes, whitespace_tokens

# Friends in one block of a hub's list.
BLOCK = 1000


def friend_pairs(edges: DataFrame, node_flags: DataFrame) -> DataFrame:
    """(a, b), a < b: each pair of different known people that ``edges`` lists in either direction."""
    ids = vertex_ids(node_flags)
    pairs = (edges.select(F.least("from_id", "to_id").alias("a"), F.greatest("from_id", "to_id").alias("b"))
             .where("a < b").distinct())
    return (pairs.join(ids.select(F.col("id").alias("a")), "a", "left_semi")
            .join(ids.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """(id, friend): every pair from either side."""
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("friend")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("friend")))))


def friends_in_common(pairs: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, common_friends), a < b, for every two people with a friend in common."""
    friends = both_ways(pairs)
    blocks = friends.groupBy("id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = (friends.join(blocks, "id")
              .select("id", "friend", "blocks", F.pmod(F.hash("friend"), F.col("blocks")).alias("own")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    left = placed.select("id", F.col("own").alias("x"), F.col("friend").alias("a"), other).withColumnRenamed("other", "y")
    right = placed.select("id", F.col("own").alias("y"), F.col("friend").alias("b"), other).withColumnRenamed("other", "x")
    return (left.join(right, ["id", "x", "y"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_friends")))


def suggest_friends(pairs: DataFrame, node_flags: DataFrame, most: int = 10, block: int = BLOCK) -> DataFrame:
    """(id, rank, suggested_id, common_friends): for every person the ``most`` others who share the most
    friends with them, ties to the smaller id. Friends are left out, and so are the owner of a person's
    network and the people in an owner's, who know each other anyway."""
    owners = (vertex_ids(node_flags).select(F.least("id", "ego_id").alias("a"), F.greatest("id", "ego_id").alias("b"))
              .where("a < b"))
    new = friends_in_common(pairs, block).join(pairs.union(owners).distinct(), ["a", "b"], "left_anti")
    sides = new.select("common_friends", F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("suggested_id")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("suggested_id")))))
    best = Window.partitionBy("id").orderBy(F.desc("common_friends"), "suggested_id")
    return (sides.select("id", F.row_number().over(best).alias("rank"), "suggested_id", "common_friends")
            .where(F.col("rank") <= most))


def label_round(friends: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, label) after one round: everyone in ``friends`` (id, friend) takes the label that most of
    their friends have in ``labels``, ties to the smallest."""
    votes = (friends.join(labels.select(F.col("id").alias("friend"), "label"), "friend")
             .groupBy("id", "label").agg(F.count(F.lit(1)).alias("n")))
    return (votes.groupBy("id").agg(F.max(F.struct("n", (-F.col("label")).alias("label"))).alias("best"))
            .select("id", (-F.col("best.label")).alias("label")))


def communities(labels: DataFrame) -> DataFrame:
    """(id, community, size): people with the same label, named after the smallest id among them."""
    groups = labels.groupBy("label").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("size"))
    return labels.join(groups, "label").select("id", "community", "size")


def set_values(people: DataFrame, feature_names: DataFrame) -> DataFrame:
    """(node_id, ego_id, attribute, value_id, pos) of every set flag of ``people`` (node_id, ego_id, flags)."""
    return (people.select("node_id", "ego_id", F.posexplode(whitespace_tokens(F.col("flags"))).alias("pos", "flag"))
            .where("flag != '0'").join(broadcast_if_small(feature_names), "pos")
            .select("node_id", "ego_id", F.col("name").alias("attribute"), "value_id", "pos"))


def circle_members(circles: DataFrame, people: DataFrame) -> DataFrame:
    """(ego_id, circle_pos, circle, node_id): the distinct members of each circle that are ``people``."""
    return (circles.select("ego_id", "circle_pos", "circle", F.explode(F.array_distinct("members")).alias("node_id"))
            .join(people.select("node_id"), "node_id", "left_semi"))


def circle_traits(circles: DataFrame, node_flags: DataFrame, feature_names: DataFrame) -> DataFrame:
    """For every circle and attribute: the value most of its members have (ties to the smallest), with
    their number and share, and the value's share among all people of the network. A person has every
    value whose flag is set, so none or several of an attribute. Attributes that no member has a value of
    are absent. ``circles`` is as read_circles returns it."""
    people = distinct_nodes(node_flags).select("node_id", "ego_id", "flags")
    values = set_values(people, feature_names).drop("pos")
    members = circle_members(circles, people)
    line = ["ego_id", "circle_pos"]
    sizes = members.groupBy(*line).agg(F.count(F.lit(1)).alias("members"))
    held = (members.join(values.drop("ego_id"), "node_id").groupBy(*line, "circle", "attribute", "value_id")
            .agg(F.count(F.lit(1)).alias("holders")))
    best = held.groupBy(*line, "circle", "attribute").agg(
        F.max(F.struct("holders", (-F.col("value_id")).alias("value_id"))).alias("best"))
    best = best.select(*line, "circle", "attribute", (-F.col("best.value_id")).alias("value_id"), "best.holders")
    networks = people.groupBy("ego_id").agg(F.count(F.lit(1)).alias("people"))
    common = values.groupBy("ego_id", "attribute", "value_id").agg(F.count(F.lit(1)).alias("network_holders"))
    return (best.join(sizes, line).join(networks, "ego_id", "left").join(common, ["ego_id", "attribute", "value_id"], "left")
            .select(*line, "attribute", "circle", "value_id", "members", "holders",
                    (F.col("holders") / F.col("members")).alias("share"),
                    (F.coalesce("network_holders", F.lit(0)) / F.col("people")).alias("network_share")))


def match_circles(circles: DataFrame, people: DataFrame, groups: DataFrame) -> DataFrame:
    """For every circle with members, the community of ``groups`` (id, community, size) that fits it best:
    people in both over people in at least one, ties to the smallest id. ``circles`` is as read_circles
    returns it, ``people`` has node_id."""
    line = ["ego_id", "circle_pos", "circle"]
    members = circle_members(circles, people)
    sizes = members.groupBy(*line).agg(F.count(F.lit(1)).alias("members"))
    shared = (members.join(groups.withColumnRenamed("id", "node_id"), "node_id")
              .groupBy(*line, "community", "size").agg(F.count(F.lit(1)).alias("common")).join(sizes, line))
    fit = F.col("common") / (F.col("members") + F.col("size") - F.col("common"))
    best = F.max_by(F.struct("community", "size", "common", fit.alias("fit")), F.struct(fit, -F.col("community")))
    return shared.groupBy(*line, "members").agg(best.alias("best")).select(*line, "members", "best.*")


def friend_similarity(pairs: DataFrame, node_flags: DataFrame, feature_names: DataFrame) -> DataFrame:
    """(attribute, friend_pairs, friend_share, network_share): how often friends, and any two people of one
    network, have the same value of each attribute. Only pairs that both have a value count; someone's
    value is the one of their last set flag. Pairs within a network are counted from how many people have
    each value, not formed."""
    people = distinct_nodes(node_flags).select("node_id", "ego_id", "flags")
    values = (set_values(people, feature_names).groupBy("node_id", "ego_id", "attribute")
              .agg(F.max_by("value_id", "pos").alias("value")))
    profiles = values.groupBy("node_id").agg(F.map_from_entries(F.collect_list(F.struct("attribute", "value"))).alias("has"))
    both = (pairs.join(profiles.select(F.col("node_id").alias("a"), F.col("has").alias("has_a")), "a")
            .join(profiles.select(F.col("node_id").alias("b"), F.col("has").alias("has_b")), "b"))
    friends = (both.select("has_b", F.explode("has_a").alias("attribute", "value"))
               .select("attribute", (F.col("value") == F.try_element_at("has_b", F.col("attribute"))).alias("same"))
               .groupBy("attribute").agg(F.count("same").alias("friend_pairs"), F.avg(F.col("same").cast("int")).alias("friend_share")))
    held = values.groupBy("ego_id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    within = (held.groupBy("ego_id", "attribute").agg(F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1)")).alias("same"))
              .groupBy("attribute").agg((F.sum("same") / F.nullif(F.sum(F.expr("n * (n - 1)")), F.lit(0))).alias("network_share")))
    return (feature_names.select(F.col("name").alias("attribute")).distinct().join(friends, "attribute", "left")
            .join(within, "attribute", "left").na.fill(0, ["friend_pairs"]))
