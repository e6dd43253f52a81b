"""Boundary values of the column functions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from pluvio.functions import expressions as X


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_parse_start_date(spark):
    got = _one(spark, X.parse_start_date("s"), [("07/05/2000",), ("7/5/2000",), (None,), ("31/02/2000",)], "s string")
    assert got == [date(2000, 5, 7), date(2000, 5, 7), None, None]


def test_sentinel_to_null(spark):
    data = [(-9999.0,), (-9000.1,), (None,), (-9000.0,), (-5.5,), (0.0,), (-9000.5,)]
    got = _one(spark, X.sentinel_to_null("v"), data, "v double")
    assert got == [None, None, None, -9000.0, -5.5, 0.0, None]


def test_station_status(spark):
    data = [("Pane",), ("Operante",), ("pane",), ("Desativada",), ("",), (None,), ("Operante ",), ("operante",)]
    got = _one(spark, X.station_status("s"), data, "s string")
    assert got == ["Malfunction", "Operating", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A"]


def test_state_region_covers_all_codes(spark):
    expected = {
        "North": "AC AM AP PA RO RR TO",
        "Northeast": "AL BA CE MA PB PE PI RN SE",
        "Central-West": "DF GO MS MT",
        "Southeast": "ES MG RJ SP",
        "South": "PR RS SC",
    }
    pairs = [(state, region) for region, states in expected.items() for state in states.split()]
    assert len(pairs) == 27
    pairs += [("sp", "N/A"), ("SP ", "N/A"), ("XX", "N/A"), (None, "N/A")]
    got = _one(spark, X.state_region("s"), [(state,) for state, _ in pairs], "s string")
    assert got == [region for _, region in pairs]


def test_season_bounds(spark):
    days = {
        date(2014, 3, 20): "Summer",
        date(2014, 12, 21): "Summer",
        date(2020, 2, 29): "Summer",
        date(2014, 3, 21): "Fall",
        date(2014, 6, 20): "Fall",
        date(2014, 6, 21): "Winter",
        date(2014, 9, 22): "Winter",
        date(2014, 9, 23): "Spring",
        date(2014, 12, 20): "Spring",
        date(2014, 1, 1): "Summer",
    }
    got = _one(spark, X.season_of_date("d"), [(d,) for d in days], "d date")
    assert got == list(days.values())
    assert _one(spark, X.season_of_date("d"), [(None,)], "d date") == ["Summer"]


def test_parse_decimal_comma(spark):
    data = [("1,2",), ("1,20",), ("1.2",), (",8",), ("-9999",), ("",), (None,), ("NA",), ("NaN",), (" 12 ",), ("x",)]
    got = _one(spark, X.parse_decimal_comma("s"), data, "s string")
    assert got == [1.2, 1.2, 1.2, 0.8, -9999.0, None, None, None, None, 12.0, None]


def test_assemble_timestamp_both_layouts(spark):
    data = [
        ("2014-03-20", "23:00"),
        ("2020/02/29", "1200 UTC"),
        ("2021/01/01", "0000 UTC"),
        ("2020/02/30", "1200 UTC"),
        (None, "1200 UTC"),
        ("2020/02/29", None),
    ]
    got = _one(spark, X.assemble_timestamp("d", "t"), data, "d string, t string")
    assert got[:3] == [datetime(2014, 3, 20, 23, 0), datetime(2020, 2, 29, 12, 0), datetime(2021, 1, 1, 0, 0)]
    assert got[3:] == [None, None, None]
    assert _one(spark, X.strip_utc_suffix("t"), [("1200 UTC",), ("23:00",), (None,)], "t string") == ["1200", "23:00", None]


def test_timestamp_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2024-01-01 00:30:00",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t")
        )
        assert df.select(X.timestamp_to_date("t")).first()[0] == date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_decode_cp1252(spark):
    raw = "Ç°²€“x”".encode("cp1252")
    got = spark.createDataFrame([(raw,)], "b binary").select(X.decode_cp1252("b")).first()[0]
    assert got == "Ç°²€“x”"


def test_hours_in_month(spark):
    data = [(2020, 2), (2021, 2), (2021, 1), (2021, 4)]
    got = _one(spark, X.hours_in_month("y", "m"), data, "y int, m int")
    assert got == [696, 672, 744, 720]


def test_exact_sum_is_order_free(spark):
    values = [(0.1,)] * 1000 + [(0.2,)] * 1000 + [(None,)]
    df = spark.createDataFrame(values, "v double")
    one = df.repartition(1).agg(X.exact_sum("v")).first()[0]
    many = df.repartition(7).agg(X.exact_sum("v")).first()[0]
    assert one == many == 300.0
    assert spark.createDataFrame([(None,)], "v double").agg(X.exact_sum("v")).first()[0] is None


def test_truncate_to_hour_stays_zone_less(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 00:30 on this date does not exist on the local clock of the session zone.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2018-11-04 00:30:00",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t")
        )
        got = df.select(X.truncate_to_hour("t").alias("h"))
        assert got.schema["h"].dataType.simpleString() == "timestamp_ntz"
        assert got.first()[0] == datetime(2018, 11, 4, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
