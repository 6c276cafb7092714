"""Nearest neighbours among locations, found with a grid instead of all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Finest grid. Its cells are about 12 m wide, so that ties to the metre stay within reach of a search.
FINEST = 20


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two points with ``latitude`` and ``longitude`` in degrees."""
    def radians(side: str, name: str) -> Column:
        return F.radians(F.col(f"{side}.{name}"))

    def half_sine(name: str) -> Column:
        return F.pow(F.sin((radians(a, name) - radians(b, name)) / 2), 2)

    h = half_sine("latitude") + F.cos(radians(a, "latitude")) * F.cos(radians(b, "latitude")) * half_sine("longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def nearest_locations(locations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other locations of each location, all if there are fewer.

    Points lie on a sphere in space, so the date line and the poles are places like
    any other. Space is cut into cubes, in twenty grids of halving width. Where a
    point's own cube holds ``k`` other locations, these are nearer than twice the
    cube's width; the point's cube in the next coarser grid and those around it
    thus hold its nearest ones. Each point takes the finest such grid, so crowded
    and empty areas both compare few pairs.
    """
    inside = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("location_id").isNotNull()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = locations.where(inside).select("location_id", "latitude", "longitude").distinct().withColumn(
        "at", F.array(F.cos(lat) * F.cos(lon) + 1, F.cos(lat) * F.sin(lon) + 1, F.sin(lat) + 1))

    def cell(level: Column) -> Column:
        return F.transform("at", lambda x: F.floor(x * F.pow(F.lit(2.0), level - 1)))

    # Level 0 is one cube around everything.
    gridded = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST)))).withColumn("cell", cell(F.col("level")))
    full = gridded.groupBy("level", "cell").agg(F.count_distinct("location_id").alias("n")).where(F.col("n") > k)
    fitting = gridded.join(full, ["level", "cell"]).groupBy("location_id", "latitude", "longitude").agg(F.max("level").alias("own"))
    steps = F.array(*(F.array(*(F.lit(d).cast("long") for d in (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    searches = (points.join(fitting, ["location_id", "latitude", "longitude"], "left")
                .withColumn("level", F.greatest(F.coalesce("own", F.lit(0)) - 1, F.lit(0))).withColumn("centre", cell(F.col("level")))
                .withColumn("step", F.explode(steps)).withColumn("cell", F.zip_with("centre", "step", lambda c, s: c + s)))
    pairs = searches.alias("a").join(gridded.alias("b"), ["level", "cell"]).where("a.location_id <> b.location_id")
    near = pairs.groupBy(F.col("a.location_id"), F.col("b.location_id").alias("neighbour_id")).agg(
        F.min(_distance_km("a", "b")).alias("distance_km"))
    order = Window.partitionBy("location_id").orderBy(F.round(F.col("distance_km") * 1000), "neighbour_id")
    return near.withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k).select(
        "location_id", "neighbour_rank", "neighbour_id", "distance_km")
