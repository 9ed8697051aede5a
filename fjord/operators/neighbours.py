"""Nearest reviews on the map, found by searches that widen step by step.

A place (longitude and latitude) is searched once, however many reviews lie there, and offers at most
as many reviews as an answer holds. Each step lays a grid over the study area and looks into a place's
own cell and the eight around it. The answer is final if enough reviews lie closer than anything outside
these cells can. Other places go on to a grid whose cells are four times as wide. Towns are so settled
on fine grids, and only lonely places look far. Places without a crowd around them on the next grid skip
the finer one: it would seldom settle them, and the next one has few reviews to compare there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjord.operators.cleaning import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN, valid_rating

EARTH_KM = 6371.0
NEIGHBOURS = 10
# A cell is crowded if it holds this many rated reviews for each neighbour asked for. The finer grid has about a sixth
# of a cell's reviews within reach.
CROWDED = 5
# Height of the coarsest cells in degrees of latitude. They are twice as wide in degrees of longitude, which is
# about as far on the ground here; one cell holds the whole study area.
WIDEST = 2.0
PLACE = ["longitude", "latitude"]


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance of two places given in degrees; 0 for equal ones."""
    lat = F.sin(F.radians(lat_b - lat_a) / 2)
    lon = F.sin(F.radians(lon_b - lon_a) / 2)
    chord = lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _cell(side: float) -> list[Column]:
    return [F.floor((F.col("longitude") - LON_MIN) / (2 * side)).alias("x"), F.floor((F.col("latitude") - LAT_MIN) / side).alias("y")]


def _with_cells_around(cells: DataFrame) -> DataFrame:
    """Each row of ``cells`` nine times: with its own cell and the eight around it."""
    rest = [c for c in cells.columns if c not in ("x", "y")]
    near = F.explode(F.sequence(F.col("x") - 1, F.col("x") + 1)).alias("x")
    return cells.select(*rest, near, "y").select(*rest, "x", F.explode(F.sequence(F.col("y") - 1, F.col("y") + 1)).alias("y"))


def near_crowds(places: DataFrame, rated: DataFrame, side: float, k: int) -> DataFrame:
    """The places with a crowded cell among the nine that a search on the grid of cells ``side`` high looks into."""
    crowded = rated.groupBy(*_cell(side)).count().where(F.col("count") >= CROWDED * k).select("x", "y")
    return places.select(*PLACE, *_cell(side)).join(_with_cells_around(crowded), ["x", "y"], "left_semi").select(*PLACE)


def nearest_in_cells(places: DataFrame, rated: DataFrame, side: float, k: int) -> DataFrame:
    """Per place with a final answer on the grid of cells ``side`` high: neighbours, estimate and farthest_km."""
    around = _with_cells_around(places.select(*PLACE, *_cell(side)))
    offered = rated.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "record_id", "rating", *_cell(side))
    found = around.join(offered, ["x", "y"]).select(
        *PLACE, "record_id", "rating", distance_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat")).alias("km"))
    last = side >= WIDEST
    if not last:   # cells end a little farther away than this, in each direction
        found = found.where(F.col("km") < 0.99 * EARTH_KM * math.radians(side))
    order = F.row_number().over(Window.partitionBy(*PLACE).orderBy("km", "record_id"))
    return (found.withColumn("nr", order).where(F.col("nr") <= k).groupBy(*PLACE)
            .agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("rating").alias("estimate"), F.max("km").alias("farthest_km"))
            .where(F.lit(last) | (F.col("neighbours") == k)))


def estimate_missing_ratings(reviews: DataFrame, folder: str, k: int = NEIGHBOURS) -> DataFrame:
    """(record_id, review_id, neighbours, estimate, farthest_km) of each of ``reviews`` without a valid
    rating: the mean rating of the ``k`` nearest reviews that have one, or of all if there are fewer.

    Of equally distant reviews, the smaller record_id comes first. Without any rated review, neighbours is
    0 and the measures are NULL. ``reviews`` are parsed and lie in the study area. Steps are saved in the
    new folder ``folder``."""
    spark = reviews.sparkSession

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # read several times below, and often costly to work out
    reviews = save(reviews.select("record_id", "review_id", *PLACE, "rating"), "reviews")
    rank = F.row_number().over(Window.partitionBy(*PLACE).orderBy("record_id"))
    rated = save(reviews.where(valid_rating()).select(*PLACE, "record_id", "rating", rank.alias("nr"))
                 .where(F.col("nr") <= k).drop("nr"), "rated")
    unrated = save(reviews.where(~F.coalesce(valid_rating(), F.lit(False))).select("record_id", "review_id", *PLACE), "unrated")
    left = save(unrated.select(*PLACE).distinct(), "places")
    # Spread evenly, k reviews would lie in each cell of this height. Towns are denser, so finer grids come first.
    even = math.sqrt((LON_MAX - LON_MIN) * (LAT_MAX - LAT_MIN) / 2 * k / max(1, rated.count()))
    side, answers = min(WIDEST, even / 16), []
    while not left.isEmpty():
        wider = min(WIDEST, 4 * side)
        tried = save(near_crowds(left, rated, wider, k), f"tried-{side}") if side < WIDEST else left
        if not tried.isEmpty():
            answers.append(save(nearest_in_cells(tried, rated, side, k), f"answers-{side}"))
            left = save(left.join(answers[-1], PLACE, "left_anti"), f"places-{side}")
        if side == WIDEST:
            break
        side = wider
    if not answers:
        return unrated.selectExpr("record_id", "review_id", "0 AS neighbours", "double(NULL) AS estimate", "double(NULL) AS farthest_km")
    found = answers[0]
    for answer in answers[1:]:
        found = found.union(answer)
    return (unrated.join(found, PLACE, "left")
            .select("record_id", "review_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "estimate", "farthest_km"))
