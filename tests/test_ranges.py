"""Range totals against brute force, and the jobs built on them."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from fieldspark.operators.ranges import range_totals
from fieldspark.plans import farm_jobs


def test_totals_match_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", None]
    facts = [(rng.choice(keys), rng.randrange(400), Decimal(rng.randrange(90)) / 4) for _ in range(500)]
    rows = [(i, rng.choice([*keys, "none"]), rng.randrange(-50, 500)) for i in range(200)]
    ranges = {"past": (None, -1), "near": (-20, 0), "next": (1, 60)}
    got = range_totals(spark.createDataFrame(rows, "id int, k string, at bigint"),
                       spark.createDataFrame(facts, "k string, at bigint, v decimal(10,2)"), ["k"], ranges, value="v", block=45).collect()
    assert len(got) == len(rows)
    for r in got:
        for name, (since, until) in ranges.items():
            held = [(t, v) for k, t, v in facts if k is not None and k == r.k
                    and (since is None or t >= r["at"] + since) and t <= r["at"] + until]
            assert (r[f"n_{name}"], r[f"total_{name}"], r[f"latest_{name}"]) == (
                len(held), sum(v for _, v in held), max((t for t, _ in held), default=None))


def test_filled_conditions_take_the_last_report(spark, sf001):
    filled = {r.ts: r for r in farm_jobs.field_conditions_filled(spark, sf001).collect()}
    sensor = {r.ts for r in farm_jobs.stg_sensor(spark, sf001).select("ts").distinct().collect() if r.ts}
    weather = sorted({r.ts for r in farm_jobs.stg_weather(spark, sf001).select("ts").collect() if r.ts})
    soil = sorted({r.ts for r in farm_jobs.stg_soil(spark, sf001).select("ts").collect() if r.ts})
    assert set(filled) == sensor
    for ts in random.Random(1).sample(sorted(sensor), 300):
        for reports, found in ((weather, filled[ts].weather_ts), (soil, filled[ts].soil_ts)):
            assert found == max((r for r in reports if ts - timedelta(hours=6) <= r <= ts), default=None)
    fact = {r.ts: r for r in farm_jobs.fact_sensor(spark, sf001).collect()}
    same = {ts: r for ts, r in filled.items() if r.weather_ts == ts == r.soil_ts}
    assert set(same) == set(fact)
    assert all(same[ts][c] == r[c] for ts, r in fact.items() for c in r.asDict())


def test_irrigation_response_matches_pairs(spark, sf001):
    irrigations = [r for r in farm_jobs.stg_irrigation(spark, sf001).collect() if r.ts]
    readings = {}
    for r in farm_jobs.stg_sensor(spark, sf001).collect():
        if r.ts:
            readings.setdefault(r.sensor_id, []).append((r.ts, float(r.avg_soil_moisture)))
    want = {}
    for i in irrigations:
        near = readings.get(f"S{i.sensor_id}", [])
        before = [v for t, v in near if timedelta(0) < i.ts - t <= timedelta(hours=48)]
        after = [v for t, v in near if timedelta(0) < t - i.ts <= timedelta(hours=48)]
        m = want.setdefault(i.irrigation_method, [0, []])
        m[0] += 1
        if before and after:
            m[1].append((sum(before) / len(before), sum(after) / len(after)))
    got = farm_jobs.irrigation_response(spark, sf001).collect()
    assert {r.irrigation_method for r in got} == set(want)
    for r in got:
        n, pairs = want[r.irrigation_method]
        assert (r.irrigations, r.measured) == (n, len(pairs))
        for mean, side in ((r.mean_before, 0), (r.mean_after, 1)):
            assert (mean is None) == (not pairs) and (not pairs or abs(mean - sum(p[side] for p in pairs) / len(pairs)) < 1e-6)
