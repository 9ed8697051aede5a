"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, saved


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b): id and component_id, the smallest id that links lead to.

    Every round ties each id, and all its neighbours, to the smallest of them, until each has
    one tie, to the smallest id of its component; chains shorten by half or more each time. A
    round is a grouped minimum, combined before the shuffle, and a join back. Both sides of the join
    are saved tables, so that adaptive execution can split ids with very many links.
    """
    spark = links.sparkSession
    folder = new_folder(spark, "components")
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
                  .distinct(), f"{folder}/0")
    step = 0
    while True:
        step += 1
        both = edges.select("id", "low").union(edges.select(F.col("low"), F.col("id")))
        least = saved(both.groupBy("id").agg(F.min("low").alias("low")).select("id", F.least("id", "low").alias("least")),
                      f"{folder}/{step}-least")
        # larger neighbours go to the smallest neighbour, and so does the id itself
        tied = (both.where("low > id").join(least.hint("merge"), "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
                .union(least.select("id", "least")).where("id != low").distinct())
        tied = saved(tied, f"{folder}/{step}-tied")
        lowest = saved(tied.groupBy("id").agg(F.min("low").alias("least")), f"{folder}/{step}-lowest")
        following = (tied.join(lowest.hint("merge"), "id").where("low != least")
                     .select(F.col("low").alias("id"), F.col("least").alias("low"))
                     .union(lowest.select("id", "least")).where("id != low").distinct())
        edges = saved(following, f"{folder}/{step}")
        # settled once every id has one tie, to an id without ties
        ties = (edges.select("id", F.lit(1).alias("up"), F.lit(0).alias("down"))
                .union(edges.select("low", F.lit(0), F.lit(1)))
                .groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if ties.where("up + down > 1").isEmpty():
            roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
            return edges.select("id", F.col("low").alias("component_id")).union(roots)
