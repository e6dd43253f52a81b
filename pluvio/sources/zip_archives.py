"""Reading the published yearly ZIP archives from storage into a table of members.

The archives are listed with Spark's ``binaryFile`` source, restricted to the requested
years by a path glob (``{2013,2014,...}.zip``) so archives outside the range are never
read. Each archive is then opened on an executor with Python's ``zipfile`` inside
``mapInArrow``: the only per-row Python in the library, because no built-in reader opens
ZIP containers. Members are emitted one at a time, so an executor holds one archive and
one member, never a whole year's extracted files.

The result has the same columns as a members table (``archive_name``, ``member_path``,
``modified_at``, ``content``), so every later step is the same built-in Spark plan.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def archive_glob(folder: str, start_year: int, end_year: int) -> str:
    """Path glob naming the archives ``<year>.zip`` of an inclusive year range in ``folder``."""
    years = ",".join(str(y) for y in range(start_year, end_year + 1))
    return f"{folder.rstrip('/')}/{{{years}}}.zip"


PACKED_SCHEMA = "archive_name string, member_path string, modified_at timestamp, part long, method int, packed binary"
# How members may be packed: not at all, or by the usual method, which any task can undo without the archive.
STORED, DEFLATED = zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED
LOCAL_HEADER_BYTES = 30


def _packed_bytes(archive: bytes, info: zipfile.ZipInfo) -> bytes:
    """A member as it lies in the archive, behind a header whose last four bytes tell the lengths of its name and extra field."""
    name, extra = struct.unpack_from("<HH", archive, info.header_offset + LOCAL_HEADER_BYTES - 4)
    start = info.header_offset + LOCAL_HEADER_BYTES + name + extra
    return archive[start : start + info.compress_size]


def _packed_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            content = content.as_py()
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for part, info in enumerate(archive.infolist()):
                    if info.is_dir():
                        continue
                    plain = info.compress_type not in (STORED, DEFLATED) or info.flag_bits & 1
                    row = {
                        "archive_name": path.rsplit("/", 1)[-1],
                        "member_path": info.filename,
                        "modified_at": datetime(*info.date_time, tzinfo=timezone.utc),
                        "part": part,
                        "method": STORED if plain else info.compress_type,
                        "packed": archive.read(info) if plain else _packed_bytes(content, info),
                    }
                    yield pa.RecordBatch.from_pylist([row], PACKED)


PACKED = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_path", pa.string()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
        ("part", pa.int64()),
        ("method", pa.int32()),
        ("packed", pa.binary()),
    ]
)


def _unpacked_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, method in enumerate(batch.column("method").to_pylist()):
            packed = batch.column("packed")[i].as_py()
            content = packed if method == STORED else zlib.decompress(packed, -zlib.MAX_WBITS)
            yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], pa.array([content], pa.binary())], MEMBER_SCHEMA.fieldNames())


def read_zip_archives(spark: SparkSession, folder: str, start_year: int, end_year: int) -> DataFrame:
    """Members of the archives ``<year>.zip`` in ``folder`` for ``start_year`` to ``end_year``.

    A year without an archive is simply absent. ZIP timestamps carry no zone; they are taken as UTC. One task reads an archive's directory and deals its
    members, still packed, over all tasks, which unpack and parse them; so a large archive does not keep a single task busy.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(archive_glob(folder, start_year, end_year))
        .select("path", "content")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = archives.mapInArrow(_packed_members, PACKED_SCHEMA).repartition(tasks, "archive_name", "part")
    return dealt.mapInArrow(_unpacked_members, MEMBER_SCHEMA)


def read_station_folder(spark: SparkSession, folder: str, archive_name: str) -> DataFrame:
    """Loose station files of one folder (not recursive) as members of archive ``archive_name``.

    Only files whose names end in ``csv`` in any case are read (no dot needed), through
    ``binaryFile`` with a glob filter, so notes and backups in the folder are never opened.
    Spark's listing skips names starting with ``_`` or ``.``.
    """
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*[cC][sS][vV]")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return files.select(
        F.lit(archive_name).alias("archive_name"),
        F.element_at(F.split("path", "/"), -1).alias("member_path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
