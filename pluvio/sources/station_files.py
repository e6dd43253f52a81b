"""Station CSV files: preamble, header and reading lines, parsed with built-in expressions.

A station file is cp1252 text with ``;`` between fields and a decimal comma. Lines 1 to 8
are a preamble whose line 4 holds the station code; line 9 is the header; readings follow,
one per line. Each member is one row holding its bytes. The task that reads it finds the code and the header and cuts the
text into blocks of lines; the blocks are dealt evenly over tasks, which parse them. So neither a very long file nor one
that is listed very often keeps a single task busy.

Fields are found by header name, not by position, so files with swapped columns or an
extra column parse the same as the rest.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.expressions import assemble_timestamp, decimal_point_number, decode_cp1252
from pluvio.schemas import FILE_COLUMNS, HEADER_NAMES, MEASURES, MEMBER_KEY

STATION_CODE_LINE = 4
HEADER_LINE = 9
FIELDS_READ = 19
BLOCK_LINES = 500
#: Blocks are dealt over up to so many tasks, whatever the session's number of shuffle partitions: small ones are merged, and a task's share stays small.
BLOCK_TASKS = 200
PREAMBLE_FIELDS = ("state", "name", "station_code", "latitude", "longitude", "altitude", "founded")


def _header_map():
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in HEADER_NAMES.items()))


def _position_col(name: str) -> str:
    return f"_pos_{name}"


def with_member_layout(members: DataFrame) -> DataFrame:
    """Add a member's lines, station code, header fields and the position of every known column.

    ``station_code`` is the second ``;`` field of line 4, exactly as written (NULL when
    missing); ``header`` holds the first 19 fields of line 9 and ``column_names`` their
    English names (unknown headers pass unchanged).
    """
    lines = F.split(decode_cp1252("content"), r"\r?\n")
    with_lines = members.withColumn("_lines", lines)
    header_fields = F.split(F.get(F.col("_lines"), HEADER_LINE - 1), ";")
    header = F.array(*[F.get(header_fields, i) for i in range(FIELDS_READ)])
    known = _header_map()
    names = F.transform(header, lambda h: F.coalesce(F.try_element_at(known, h), h))
    code = F.get(F.split(F.get(F.col("_lines"), STATION_CODE_LINE - 1), ";"), 1)
    laid_out = with_lines.withColumns({"station_code": code, "header": header, "column_names": names})
    return laid_out.withColumns({_position_col(c): F.array_position("column_names", c) for c in FILE_COLUMNS})


def with_header_faults(members: DataFrame) -> DataFrame:
    """Add the columns that no header of a member names (``missing``) and the headers that name no column (``unrecognised``).

    Headers are known by their exact spelling. Both lists are sorted and empty for a member in good order.
    """
    known = _header_map()
    named = F.transform("header", lambda header: F.try_element_at(known, header))
    unknown = F.filter("header", lambda header: (header != "") & F.try_element_at(known, header).isNull())
    faults = F.struct(
        F.array_sort(F.array_except(F.array(*[F.lit(c) for c in FILE_COLUMNS]), named)).alias("missing"),
        F.array_sort(F.array_distinct(unknown)).alias("unrecognised"),
    )
    # Generated rather than projected, so that a filter on the lists does not decode the file once for every header.
    return with_member_layout(members).select(*members.columns, F.inline(F.array(faults)))


def preamble_fields(members: DataFrame) -> DataFrame:
    """What lines 2 to 8 of each member say of its station, as written; blank or absent fields give NULL."""
    lines = F.split(decode_cp1252("content"), r"\r?\n", HEADER_LINE)
    with_lines = members.select(*MEMBER_KEY, "archive_year", lines.alias("_lines"))
    values = {name: F.get(F.split(F.get("_lines", F.lit(i)), ";"), 1) for i, name in enumerate(PREAMBLE_FIELDS, start=1)}
    return with_lines.select(
        *MEMBER_KEY, "archive_year", *[F.when(F.trim(value) != "", value).alias(name) for name, value in values.items()]
    )


def header_positions(members: DataFrame) -> DataFrame:
    """One row per member and header position 1 to 19: the header as written and its column name."""
    laid_out = with_member_layout(members).select(*MEMBER_KEY, "header", "column_names").distinct()
    return laid_out.select(
        *MEMBER_KEY,
        F.posexplode(F.arrays_zip(F.col("header").alias("header"), F.col("column_names").alias("column_name"))).alias(
            "_p", "_h"
        ),
    ).select(
        *MEMBER_KEY,
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_h.header").alias("header"),
        F.col("_h.column_name").alias("column_name"),
    )


def _line_numbers(line):
    """All ``;`` fields of a line as doubles: decimal commas become points (every comma of
    a line is a decimal mark); blank or non-numeric fields give NULL."""
    return F.transform(F.split(F.translate(line, ",", "."), ";"), decimal_point_number)


def raw_lines(members: DataFrame, keep_member_rows: bool = False, fold_copies: bool = False) -> DataFrame:
    """Every non-empty line after the header, with its 1-based line number, text and numbers.

    Carries the member key, archive year, station code and the known column positions.
    ``_numbers`` holds every field of the line parsed as a double. It is computed inside
    the explode, once per line: a filter on a measure can then never be pushed below the
    explode, where Catalyst would substitute (and so repeat) the parse in each condition.

    A member that is listed twice gives its lines twice, unless ``fold_copies`` is set. Copies of a block lie in one task, so
    they are folded there without a shuffle, as text: parsed lines take several times the memory.

    With ``keep_member_rows`` the first line of every member is kept as well and the
    boolean ``is_reading`` tells reading lines apart, so per-member counts include
    members without a single reading line, in the same pass.
    """
    carried = [*MEMBER_KEY, "archive_year", "station_code", *[_position_col(c) for c in FILE_COLUMNS]]
    starts = F.sequence(F.lit(1), F.size("_lines"), F.lit(BLOCK_LINES))
    blocks = F.transform(starts, lambda start: F.slice("_lines", start, F.lit(BLOCK_LINES)))
    # The outer forms keep Catalyst from inferring a "non-empty array" filter that it would
    # push below the exchange, which would decode every member twice.
    dealt = (
        with_member_layout(members)
        .select(*carried, F.posexplode_outer(blocks).alias("_block", "_block_lines"))
        .hint("rebalance", BLOCK_TASKS, *MEMBER_KEY, "_block")
    )
    if fold_copies:
        dealt = dealt.dropDuplicates([*MEMBER_KEY, "_block"])
    parsed = F.transform("_block_lines", lambda line: F.struct(line.alias("line"), _line_numbers(line).alias("numbers")))
    exploded = dealt.select(*carried, "_block", F.posexplode_outer(parsed).alias("_idx", "_parsed"))
    line_number = F.col("_block") * BLOCK_LINES + F.col("_idx") + 1
    is_reading = (line_number > HEADER_LINE) & (F.col("_parsed.line") != "")
    kept = (is_reading | (line_number == 1)) if keep_member_rows else is_reading
    extra = [F.coalesce(is_reading, F.lit(False)).alias("is_reading")] if keep_member_rows else []
    return exploded.filter(kept).select(
        *carried,
        "_block",
        line_number.cast("int").alias("line_number"),
        F.col("_parsed.line").alias("line"),
        F.col("_parsed.numbers").alias("_numbers"),
        *extra,
    )


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (first 19 fields as text, NULL-padded) and one text column per known column."""
    parts = F.split(F.col("line"), ";")
    named = {f"raw_{c}": F.get(parts, F.col(_position_col(c)) - 1) for c in FILE_COLUMNS}
    return lines.withColumns({"fields": F.array(*[F.get(parts, i) for i in range(FIELDS_READ)]), **named})


def with_parsed_values(lines: DataFrame) -> DataFrame:
    """Add the parsed reading: ``date`` (zone-less UTC timestamp) and the 17 measures as doubles.

    Each measure picks its number from the line's parsed fields by header position.
    """
    fielded = with_raw_fields(lines)

    def measure(name: str):
        return F.get(F.col("_numbers"), F.col(_position_col(name)) - 1)

    parsed = {"date": assemble_timestamp("raw_date", "raw_time")}
    parsed.update({m: measure(m) for m in MEASURES})
    return fielded.withColumns(parsed)
