"""Approximate aggregates for dashboards over very large facts.

Both are mergeable sketches: each task builds a partial sketch and only the sketches
cross the shuffle, so a state or region holding a large share of the readings costs no
more network than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% relative
# standard error; the sketch counts exactly while it holds few distinct values.
HLL_LG_K = 14

# Accuracy of the quantile sketch: rank error at most 1/10,000 of the group's values.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_by_region_year(fact: DataFrame) -> DataFrame:
    """Estimated distinct reporting station codes per macro-region and calendar year."""
    return fact.groupBy("brazil_region", "calendar_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_code", HLL_LG_K)).alias("stations")
    )


def station_sketches_by_region_year(fact: DataFrame) -> DataFrame:
    """Stored-sketch form: one binary HLL sketch per region and year.

    Sketches of separate loads can be merged later with ``hll_union_agg`` (for example to
    roll years up to decades) without rereading the readings.
    """
    return fact.groupBy("brazil_region", "calendar_year").agg(
        F.hll_sketch_agg("station_code", HLL_LG_K).alias("station_sketch")
    )


def approx_temperature_quantiles_by_state(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile of hourly dry-bulb temperature per state, from a quantile sketch."""
    t = F.col("dry_bulb_air_temperature")
    return (
        fact.filter(t.isNotNull())
        .groupBy("brazil_state")
        .agg(
            F.count(t).alias("readings"),
            F.percentile_approx(t, 0.5, QUANTILE_ACCURACY).alias("p50_temp"),
            F.percentile_approx(t, 0.9, QUANTILE_ACCURACY).alias("p90_temp"),
        )
    )
