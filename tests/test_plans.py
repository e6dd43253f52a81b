"""Physical-plan checks: joins broadcast, filters and years prune, ingest never shuffles whole files."""

from __future__ import annotations

import re

import pytest

from pluvio.operators import analyses, cleaning, models
from pluvio.plans import dashboard, files
from pluvio.session import read_table
from pluvio.sources.archives import select_archive_years
from pluvio.sources.lake import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    return df._jdf.queryExecution().toString()


def test_fact_joins_are_broadcast(spark, sf001):
    readings = read_table(spark, sf001, "landed_readings")
    stations = models.weather_stations(read_table(spark, sf001, "station_seed"))
    fact = models.fact_weather_logs(readings, stations, models.dim_calendar(readings))
    fact.count()
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") == 2, plan
    assert "SortMergeJoin" not in plan


def test_analysis_scans_only_needed_columns(spark, sf001):
    plan = _explain(dashboard.rain_by_state_year(spark, sf001))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    readings_schema = [s for s in read_schemas if "total_precipitation" in s][0]
    assert readings_schema.split(",") == ["station_code:string", "date:timestamp_ntz", "total_precipitation:double"]


def test_year_range_reaches_the_scan(spark, sf001):
    files = read_table(spark, sf001, "station_files")
    plan = _explain(select_archive_years(files, 2014, 2016))
    pushed = re.search(r"PushedFilters: \[([^\]]*\])", plan).group(1)
    assert "In(archive_name, [2014.zip,2015.zip,2016.zip]" in pushed, plan


def test_ingest_neither_compares_nor_shuffles_whole_files(spark, sf001):
    clean = cleaning.clean_station_files(read_table(spark, sf001, "station_files"))
    plan = _explain(clean)
    physical = plan[plan.index("== Physical Plan =="):]
    exchanges = re.findall(r"Exchange hashpartitioning\(([^\n]*)", physical)
    assert len([e for e in exchanges if "_block#" in e]) == 1, physical
    for line in physical.splitlines():
        if re.search(r"Aggregate|Sort|Exchange", line):
            assert "content#" not in line, line
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in physical


@pytest.mark.parametrize(
    "job",
    [
        files.assemble_timestamp_lines,
        files.ingest_quality_report,
        files.dedup_lines_within_file,
        files.drop_failed_lines,
        files.cast_measures_lines,
        files.parse_decimal_comma_lines,
        files.station_csv_read,
        files.strip_utc_suffix_lines,
        files.tag_station_code,
    ],
)
def test_tasks_hold_no_parsed_lines(spark, sf001, job):
    """Copies of members are folded as blocks of text, and the number of tasks grows with the files, not with a setting."""
    plan = _explain(job(spark, sf001))
    physical = plan[plan.index("== Physical Plan =="):]
    assert re.search(r"_block#\d+, 200\), REBALANCE_PARTITIONS_BY_COL", physical), physical
    for line in physical.splitlines():
        if re.search(r"Aggregate|Sort", line):
            assert not re.search(r"\b(line|_numbers|_parsed)#", line), line


def test_stored_fact_prunes_years(spark, sf001):
    warehouse = Warehouse.fresh(spark, "prune")
    readings = read_table(spark, sf001, "landed_readings")
    stations = models.weather_stations(read_table(spark, sf001, "station_seed"))
    fact = warehouse.store_table(models.fact_weather_logs(readings, stations), "fact_weather_logs", ["calendar_year"])
    plan = _explain(analyses.summer_rain_by_year(fact, 2023, 2))
    assert re.search(r"PartitionFilters: \[[^\]]*calendar_year", plan), plan
