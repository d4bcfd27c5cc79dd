"""Spelling repairs and nearest sensors against brute force."""

from __future__ import annotations

import math
import random

from fieldspark.operators.neighbours import nearest_others
from fieldspark.operators.spelling import nearest_accepted
from fieldspark.plans import farm_jobs, feeds


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_brute_force(spark):
    rng = random.Random(4)
    accepted = ["Corn", "Cord", "Wheat", "Überrot", "a", "Partly Cloudy"]
    values = {"", "corn", "Partly  Cluody", "überrott", "x" * 3000}  # made-up misspellings
    for word in accepted * 40:
        letters = list(word)
        for _ in range(rng.randrange(4)):
            letters.insert(rng.randrange(len(letters) + 1), rng.choice("coraü "))
            del letters[rng.randrange(len(letters))]
        values.add("".join(letters))
    frames = [spark.createDataFrame([("t", v) for v in rows], "k string, value string") for rows in (values, accepted)]
    got = nearest_accepted(*frames, ["k"]).collect()
    assert len(got) == len(values)
    for r in got:
        best = min((edit_distance(r.value.lower(), a.lower()), a.encode()) for a in accepted) if len(r.value) < 50 else (9, b"")
        assert (r.edits, r.suggestion) == ((best[0], best[1].decode()) if best[0] <= 2 else (None, None)), r


def test_known_repairs_are_found(spark, sf001):
    got = {(r.table_name, r.column_name, r.value): r.suggestion for r in farm_jobs.category_spelling_repairs(spark, sf001).collect()}
    repairs = {("crop_raw", "crop_type"): feeds.CROP_TYPE_FIXES, ("crop_raw", "growth_stage"): feeds.GROWTH_STAGE_FIXES,
               ("crop_raw", "pest_issue"): feeds.PEST_ISSUE_FIXES, ("pest_raw", "pest_type"): feeds.PEST_TYPE_FIXES,
               ("pest_raw", "pest_severity"): feeds.PEST_SEVERITY_FIXES, ("weather_raw", "weather_condition"): feeds.WEATHER_CONDITION_FIXES,
               ("irrigation_raw", "irrigation_method"): feeds.IRRIGATION_METHOD_FIXES,
               ("irrigation_raw", "water_source"): feeds.WATER_SOURCE_FIXES}
    found = [(key, wrong) for key, fixes in repairs.items() for wrong, right in fixes.items() if got.get((*key, wrong)) == right]
    assert len(found) == sum(map(len, repairs.values()))


def metres(a, b) -> int:
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def test_neighbours_match_all_pairs(spark):
    rng = random.Random(9)
    places = [(f"s{i % 90}", rng.choice([10.0, 10.001, -89.99]) + rng.random() / 99, rng.choice([179.999, -179.999, 5.0]) + rng.random() / 999)
              for i in range(120)]
    places += [(f"same{i}", 47.0, 11.0) for i in range(12)] + [("far", -60.0, 100.0), ("s1", 10.0, 5.0)] + places[:9]
    got = {}
    for r in nearest_others(spark.createDataFrame(places, "id string, latitude double, longitude double"), "id", 5).collect():
        got.setdefault(r.id, {})[r.neighbour_rank] = (r.distance_m, r.neighbour_id)
    ids = {p[0] for p in places}
    assert set(got) == ids
    for i in ids:
        pairs = {}
        for own in places:
            for other in places if own[0] == i else ():
                if other[0] != i:
                    pairs[other[0]] = min(pairs.get(other[0], 1 << 40), metres(own[1:], other[1:]))
        want = sorted((d, o) for o, d in pairs.items())[:5]
        assert [got[i][n] for n in sorted(got[i])] == want and sorted(got[i]) == [1, 2, 3, 4, 5]


def test_few_sensors_have_fewer_neighbours(spark):
    two = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0)], "id string, latitude double, longitude double")
    got = nearest_others(two, "id", 5).collect()
    assert sorted((r.id, r.neighbour_id, r.distance_m) for r in got) == [("a", "b", 20015087), ("b", "a", 20015087)]
    assert nearest_others(two.where("id = 'a'"), "id", 5).count() == 0
