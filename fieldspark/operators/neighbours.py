"""The nearest others of each placed thing, on the sphere.

Places become points on a unit sphere, where nothing is cut at a meridian or a
pole, and points fall into cubes.  Whatever is nearer than the edge of a cube lies
in it or in one of the 26 around it, so a search there is complete up to that
distance.  It starts with small cubes; things that have not found enough others
go on with cubes four times as large, up to the whole sphere.  Dense places are
thus settled among few candidates, and only remote ones look far.

Things at exactly the same place are alike to everyone else but for their names,
which break ties, so only the first few of them are candidates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.sources.tables import stored

EARTH_RADIUS = 6_371_000
GROWTH = 4


def nearest_others(places: DataFrame, id_col: str, k: int, radius: float = EARTH_RADIUS, first_edge: float = 2.0 ** -15) -> DataFrame:
    """(id, neighbour_rank, neighbour_id, distance_m) of the ``k`` nearest others.

    ``places`` has the id, ``latitude`` and ``longitude`` in degrees; an id may have
    several places, the nearest of which count.  Distances are great circles rounded
    to whole metres, ties going to the smaller id.  ``first_edge`` is the edge of the
    smallest cubes in radii, about 200 m on Earth.
    """
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    points = stored(places.select(F.col(id_col).alias("id"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                                  F.sin(lat).alias("z")).distinct())
    place = F.row_number().over(Window.partitionBy("x", "y", "z").orderBy("id"))
    candidates = stored(points.withColumn("place", place).where(F.col("place") <= k + 1).drop("place"))
    open_ids, found, edge = points.select("id").distinct(), [], first_edge
    while True:
        whole = edge >= 2
        near = _within_reach(points.join(open_ids, "id", "left_semi"), candidates, edge, radius)
        best = near.groupBy("id", "neighbour_id").agg(F.min("distance_m").alias("distance_m"))
        order = Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
        top = stored(best.withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k))
        if whole:
            found.append(top)
            break
        # Others beyond the edge may still be as near once distances are rounded.
        complete = int(2 * radius * _half_angle(edge)) - 1
        settled = top.where(F.col("distance_m") < complete).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("id")
        found.append(top.join(settled, "id", "left_semi"))
        open_ids = stored(open_ids.join(settled, "id", "left_anti"))
        if open_ids.isEmpty():
            break
        edge *= GROWTH
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(id_col), "neighbour_rank", "neighbour_id", "distance_m")


def _half_angle(chord: float) -> float:
    return math.asin(min(1.0, chord / 2))


def _within_reach(points: DataFrame, candidates: DataFrame, edge: float, radius: float) -> DataFrame:
    """Pairs of points with candidates in the same cube or those around it."""
    around = [F.explode(F.array(*[F.floor(F.col(c) / edge) + i for i in (-1, 0, 1)])).alias(f"c{c}") for c in "xyz"]
    reach = points
    for column in around:
        reach = reach.select("*", column)
    others = candidates.select(F.col("id").alias("neighbour_id"), *[F.col(c).alias(f"o{c}") for c in "xyz"], *[F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"])
    chord = F.sqrt(sum(((F.col(c) - F.col(f"o{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
    distance = F.round(2 * radius * F.asin(F.least(F.lit(1.0), chord / 2))).cast("bigint")
    return reach.join(others, ["cx", "cy", "cz"]).where(F.col("id") != F.col("neighbour_id")).select(
        "id", "neighbour_id", distance.alias("distance_m"))
