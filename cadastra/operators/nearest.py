"""Great-circle distance from every position to the nearest of many others, without comparing all pairs.

Positions become points of the unit sphere, so poles, the date line and any
finite angle need no care.  The targets lie in a tree of cubes, each split
into smaller ones.  All positions go down the tree together: a cube stays a
candidate while its nearest corner could still beat the farthest point of the
best cube.  A position far from every target takes the same few steps as one
close to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

#: Every cube is split into SPLIT**3; the smallest ones measure the Earth's radius over SPLIT**LEVELS, about 190 m.
SPLIT, LEVELS = 8, 5

_STRIDE = 2 * SPLIT ** LEVELS + 1


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres on a sphere, angles in degrees."""
    half = lambda a, b: F.sin(F.radians(a - b) / 2)
    h = half(lat_a, lat_b) * half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))


def on_sphere(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cube(level: int) -> Column:
    side = [F.floor((F.col(axis) + 1) * SPLIT ** level).cast("long") for axis in "xyz"]
    return (side[0] * _STRIDE + side[1]) * _STRIDE + side[2]


def distance_to_nearest(positions: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct ``positions`` (lat, lon) with ``distance`` in metres to the nearest of ``targets`` (lat, lon).

    All angles are finite.  Without targets the result is empty.
    """
    goals = targets.select("lat", "lon").distinct().select("lat", "lon", *on_sphere(F.col("lat"), F.col("lon")))
    goals = goals.select("*", F.lit(0).cast("long").alias("cube0"), *[_cube(level).alias(f"cube{level}") for level in range(1, LEVELS + 1)])
    found = positions.select("lat", "lon").distinct().select("lat", "lon", *on_sphere(F.col("lat"), F.col("lon")), F.lit(0).cast("long").alias("cube"))
    own = Window.partitionBy("lat", "lon")
    for level in range(1, LEVELS + 1):
        centre = [((F.floor((F.col(axis) + 1) * SPLIT ** level) + 0.5) / SPLIT ** level - 1).alias(f"c{axis}") for axis in "xyz"]
        cubes = goals.select(F.col(f"cube{level - 1}").alias("parent"), F.col(f"cube{level}").alias("child"), *centre).distinct()
        if level == 1:
            cubes = F.broadcast(cubes)  # the sphere meets fewer than 1,500 cubes of this size
        reach = 3 ** 0.5 / 2 / SPLIT ** level + 1e-9
        away = F.sqrt(sum(((F.col(axis) - F.col(f"c{axis}")) * (F.col(axis) - F.col(f"c{axis}")) for axis in "xyz"), F.lit(0.0)))
        near = found.join(cubes, F.col("cube") == F.col("parent")).withColumn("away", away).withColumn("least", F.min("away").over(own))
        found = near.where(F.col("away") <= F.col("least") + 2 * reach).select("lat", "lon", "x", "y", "z", F.col("child").alias("cube"))
    last = goals.select(F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col(f"cube{LEVELS}").alias("in_cube"))
    pairs = found.join(last, F.col("cube") == F.col("in_cube"))
    return pairs.groupBy("lat", "lon").agg(F.min(great_circle(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))).alias("distance"))
