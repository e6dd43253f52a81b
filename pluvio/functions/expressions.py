"""Column-to-column functions.

Every function here returns a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.schemas import REGION_STATES, SENTINEL_BOUND, STATUS_LABELS

ColumnOrName = Column | str

# Fixed-point scale for sums: values are summed as integers of 1/10,000 so totals do not
# depend on partitioning or the order in which partial sums are combined.
SUM_SCALE = 10_000


# A plain decimal number with a decimal point, optionally signed and space-padded.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters that cp1252 and ISO-8859-1 decode differently (bytes 0x80 to 0x9F)."""
    latin, windows = [], []
    for code in range(0x80, 0xA0):
        try:
            ch = bytes([code]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        latin.append(chr(code))
        windows.append(ch)
    return "".join(latin), "".join(windows)


_LATIN_CONTROLS, _WINDOWS_CHARS = _cp1252_upper_half()


def decode_cp1252(content: ColumnOrName) -> Column:
    """Decode cp1252 bytes to text.

    Spark's decoder has no cp1252 charset, so the bytes are read as ISO-8859-1 (which agrees
    with cp1252 everywhere except 0x80 to 0x9F) and those code points are then translated
    to their cp1252 characters.
    """
    return F.translate(F.decode(_col(content), "ISO-8859-1"), _LATIN_CONTROLS, _WINDOWS_CHARS)


def archive_year_of(archive_name: ColumnOrName) -> Column:
    """The year of an archive named ``<year>.zip``; NULL for any other name."""
    digits = F.regexp_extract(_col(archive_name), r"^(\d{4})\.zip$", 1)
    return F.when(digits != "", digits.cast("int"))


def decimal_point_number(text: Column) -> Column:
    """A double from text already using a decimal point; NULL unless the text is a plain number.

    The pattern check comes first so the cast never meets invalid text: a lenient cast
    would raise and catch an exception for each blank or non-numeric field, which costs far
    more than the match.
    """
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Read one decimal-comma number (``12,5``, ``1,20``, ``,8``, ``-9999``) as a double.

    Blank or non-numeric text (``NA``, ``NaN``, junk) gives NULL, so the reading is later
    dropped as incomplete instead of failing the job.
    """
    return decimal_point_number(F.translate(_col(text), ",", "."))


def strip_utc_suffix(time_text: ColumnOrName) -> Column:
    """Remove the `` UTC`` suffix of the newer files' time field (``1200 UTC`` -> ``1200``)."""
    return F.regexp_replace(_col(time_text), " UTC", "")


def assemble_timestamp(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date (``YYYY-MM-DD`` or ``YYYY/MM/DD``) and a time (``HH:MM`` or ``HHMM UTC``).

    The result is a zone-less timestamp holding the UTC wall-clock time as written, so no
    session time zone can shift it. Text in any other layout gives NULL.
    """
    day = F.regexp_replace(F.trim(_col(date_text)), "/", "-")
    clock = F.regexp_replace(F.trim(strip_utc_suffix(time_text)), ":", "")
    iso = F.concat(day, F.lit(" "), F.substring(clock, 1, 2), F.lit(":"), F.substring(clock, 3, 2), F.lit(":00"))
    well_formed = day.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") & clock.rlike(r"^\d{4}$")
    return F.when(well_formed, iso.try_cast("timestamp_ntz"))


def timestamp_to_date(ts: ColumnOrName) -> Column:
    """The calendar date of a zone-less timestamp (its UTC date)."""
    return F.to_date(_col(ts))


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """A zone-less timestamp cut to its hour, built from its own fields.

    ``date_trunc`` returns a zoned timestamp and so passes through the session time
    zone, where a wall-clock hour inside a daylight-saving gap would move; this keeps
    the value zone-less throughout.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def extract_month(ts_or_date: ColumnOrName) -> Column:
    return F.month(_col(ts_or_date))


def extract_year(ts_or_date: ColumnOrName) -> Column:
    return F.year(_col(ts_or_date))


def parse_start_date(text: ColumnOrName) -> Column:
    """Parse a day/month/four-digit-year date with one or two digit day and month."""
    return F.try_to_date(_col(text), "d/M/yyyy")


def sentinel_to_null(value: ColumnOrName) -> Column:
    """NULL for a value strictly below -9000 (a failed sensor); other values unchanged."""
    v = _col(value)
    return F.when(~(v < F.lit(SENTINEL_BOUND)), v)


def station_status(situation: ColumnOrName) -> Column:
    """English status label: exact ``Pane`` and ``Operante`` are known, anything else is N/A."""
    s = _col(situation)
    cases = None
    for text, label in STATUS_LABELS.items():
        cases = (F if cases is None else cases).when(s == F.lit(text), F.lit(label))
    return cases.otherwise(F.lit("N/A"))


def state_region(state: ColumnOrName) -> Column:
    """Macro-region of an exact two-letter state code; any other value gives N/A."""
    s = _col(state)
    cases = None
    for region, states in REGION_STATES.items():
        cases = (F if cases is None else cases).when(s.isin(*states), F.lit(region))
    return cases.otherwise(F.lit("N/A"))


def season_of_date(day: ColumnOrName) -> Column:
    """Southern-hemisphere season of a date, bounds inclusive within the date's own year.

    Fall 21 Mar to 20 Jun, Winter 21 Jun to 22 Sep, Spring 23 Sep to 20 Dec; the rest of the
    year (1 Jan to 20 Mar and 21 to 31 Dec) is Summer, as is a NULL date.
    """
    d = _col(day)
    month_day = F.month(d) * 100 + F.dayofmonth(d)
    return (
        F.when(month_day.between(321, 620), F.lit("Fall"))
        .when(month_day.between(621, 922), F.lit("Winter"))
        .when(month_day.between(923, 1220), F.lit("Spring"))
        .otherwise(F.lit("Summer"))
    )


def hours_in_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Number of hours in a calendar month (672 to 744)."""
    first = F.make_date(_col(year), _col(month), F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * 24).cast("int")


def scaled_units(value: ColumnOrName) -> Column:
    """A double as a whole number of 1/10,000 units, for exact and order-free sums."""
    return F.round(_col(value) * SUM_SCALE).cast("long")


def exact_sum(value: ColumnOrName) -> Column:
    """Sum of a double column at 1/10,000 resolution; NULL when every value is NULL.

    Integer partial sums combine exactly, so the total is the same for any partitioning,
    and the aggregation keeps its fixed-width hash buffer (no decimal slow path).
    """
    return F.sum(scaled_units(value)) / F.lit(SUM_SCALE)


def units_to_value(units: ColumnOrName) -> Column:
    """Turn a sum of scaled units back into a double."""
    return _col(units) / F.lit(SUM_SCALE)


def exact_mean(value: ColumnOrName) -> Column:
    """Mean of the non-NULL values, from the exact sum and the count; NULL when none."""
    v = _col(value)
    return exact_sum(v) / F.count(v)


# Physically possible hourly values; anything outside, such as a surviving -9000 failure code, is no measurement.
TEMPERATURE_RANGE = (-60.0, 60.0)
HOURLY_RAIN_RANGE = (0.0, 500.0)


def plausible_temperature(value: ColumnOrName) -> Column:
    """An air temperature in °C, or NULL if it is none that can occur."""
    return F.when(_col(value).between(*TEMPERATURE_RANGE), _col(value))


def plausible_rain(value: ColumnOrName) -> Column:
    """The rain of an hour in mm, or NULL if it is none that can occur."""
    return F.when(_col(value).between(*HOURLY_RAIN_RANGE), _col(value))
