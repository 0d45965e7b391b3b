"""Nearest positions, connected areas, addresses and stored summaries, on small rows made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cadastra.operators.graph import connected_components
from cadastra.operators.nearest import EARTH_RADIUS_M, distance_to_nearest
from cadastra.plans import addresses, summaries


def metres(a, b):
    (lat, lon), (to_lat, to_lon) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - to_lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((lon - to_lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_all_pairs(spark):
    draw = random.Random(4)
    city = lambda n: [(48.85 + draw.gauss(0, 0.03), 2.35 + draw.gauss(0, 0.04)) for _ in range(n)]
    world = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (1.0, 179.99), (48.85, 362.35)]
    for sales, programmes in ((city(150) + world, city(80)), (world, world[::3]), (city(5), [(-48.85, -177.65)])):
        got = distance_to_nearest(spark.createDataFrame(sales * 2, "lat DOUBLE, lon DOUBLE"), spark.createDataFrame(programmes * 2, "lat DOUBLE, lon DOUBLE")).collect()
        assert len(got) == len(set(sales))
        for r in got:
            assert abs(r.distance - min(metres((r.lat, r.lon), p) for p in programmes)) < 0.01
    assert distance_to_nearest(spark.createDataFrame(world, "lat DOUBLE, lon DOUBLE"), spark.createDataFrame([], "lat DOUBLE, lon DOUBLE")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    edges = chain + [(1, i) for i in range(2, 60)] + [(70, 70), (80, 81), (81, 82), (82, 80)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {i: 1 for i in range(1, 60)} | {70: 70, 80: 80, 81: 80, 82: 80}


def test_addresses_that_differ_in_writing(spark):
    words = lambda text: spark.createDataFrame([(text,)], "t STRING").select(addresses.address_words(F.col("t"))).first()[0]
    assert words("12 bis, Bd. de l'H\u00f4pital") == words("BOULEVARD DE L HO\u0302PITAL 12 BIS") == ["12", "bis", "boulevard", "de", "hopital", "l"]
    pair = lambda a, b: addresses.similar_addresses(*[spark.createDataFrame([("75013", words(t))], "code_postal STRING, words ARRAY<STRING>") for t in (a, b)]).collect()
    assert [r.similarity for r in pair("12 bis Bd de l'Hôpital", "12 bd de l hopital")] == [5 / 6]
    assert not pair("rue de la paix", "rue de la paix") and not pair("12 rue de la paix", "14 rue de la paix") and len(pair("7", "7")) == 1


def test_summaries_read_each_release_once(spark, tmp_path):
    line = lambda release, number, price: ("75", f"m{number}", f"p{number}", "Vente", price, f"dvf/{release}/75.csv.gz")
    schema = "code_departement STRING, id_mutation STRING, id_parcelle STRING, nature_mutation STRING, valeur_fonciere STRING, _source_file STRING"
    first = [line("2024-04", i, str(i)) for i in range(101)] + [("75", "m0", None, "Echange", "9", "dvf/2024-04/75.csv.gz")]
    second = [line("2024-10", i, f"{i}.0") for i in range(100, 201)] + [(None, "x", None, "Vente", "n.c.", "dvf/2024-10/99.csv.gz")]
    table = str(tmp_path / "summaries")
    taken = lambda rows: {(r.release, r.code_departement): r for r in summaries.take_in_releases(spark.createDataFrame(rows, schema), table).select(
        "*", F.hll_sketch_estimate("transactions").alias("m"), summaries.median_price().alias("median")).collect()}
    one = taken(first)
    assert set(one) == {("2024-04", "75")} and (one["2024-04", "75"].n_rows, one["2024-04", "75"].n_prices, one["2024-04", "75"].median) == (102, 101, 50.0)
    # lines of a release that was taken in are not read again, even if they change
    both = taken([line("2024-04", 7, "1")] * 50 + second)
    assert both == taken(second) and set(both) == {("2024-04", "75"), ("2024-10", "75"), ("2024-10", None)}
    assert both["2024-04", "75"].n_rows == 102 and both["2024-10", "75"].n_rows == 203
    assert abs(both["2024-10", "75"].m - 201) <= 10 and abs(both["2024-10", "75"].median - 100) <= 2 and both["2024-10", None].median is None
