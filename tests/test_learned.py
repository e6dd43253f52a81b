"""Sketches, climate zones and imputation, checked against exact answers and held-out data."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from pluvio.operators import sketches
from pluvio.plans import dashboard


def test_distinct_stations_estimate_is_exact_for_small_groups(spark, sf01):
    fact = dashboard.analysis_fact(spark, sf01)
    approx = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_stations_by_region_year(fact).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in fact.groupBy("brazil_region", "calendar_year").agg(F.countDistinct("station_code")).collect()
    }
    assert approx == exact


def test_distinct_estimate_within_five_percent_for_many_values(spark):
    df = spark.range(0, 200_000).select(F.format_string("C%07d", "id").alias("station_code"))
    df = df.withColumns({"brazil_region": F.lit("North"), "calendar_year": F.lit(2020)})
    est = sketches.approx_distinct_stations_by_region_year(df).first().stations
    assert abs(est - 200_000) / 200_000 < 0.05


def test_quantiles_fall_within_rank_bounds(spark, sf01):
    fact = dashboard.analysis_fact(spark, sf01)
    values = defaultdict(list)
    for r in fact.select("brazil_state", "dry_bulb_air_temperature").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    for r in sketches.approx_temperature_quantiles_by_state(fact).collect():
        vals = sorted(values[r.brazil_state])
        assert r.readings == len(vals)
        for q, got in ((0.5, r.p50_temp), (0.9, r.p90_temp)):
            target = q * len(vals)
            ranks = [i for i, v in enumerate(vals) if v == got]
            tolerance = max(1.0, 0.01 * len(vals))
            assert ranks and min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= tolerance
