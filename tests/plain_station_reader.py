"""A plain-Python reading of the station-file rules, used to check the Spark jobs.

It walks every member row by row with the standard library only: decode cp1252, split
lines, take the code from line 4 and the header from line 9, parse every reading line
and apply the cleaning rules in order.
"""

from __future__ import annotations

import math
import re
from datetime import datetime

import pyarrow.parquet as pq

from pluvio.schemas import HEADER_NAMES, MEASURES

def load_members(path: str):
    table = pq.read_table(path, columns=["archive_name", "member_path", "content"]).to_pylist()
    seen = {}
    for row in table:
        m = re.match(r"^(\d{4})\.zip$", row["archive_name"] or "")
        if not m:
            continue
        seen[(row["archive_name"], row["member_path"])] = (int(m.group(1)), row["content"])
    return seen


def kept_members(members):
    by_archive = {}
    for (archive, path), (year, _) in members.items():
        by_archive.setdefault(archive, []).append((path, year))
    kept = {}
    for archive, paths in by_archive.items():
        year = paths[0][1]
        nested = any(p.startswith(f"{year}/") for p, _ in paths)
        for p, _ in paths:
            parts = p.split("/")
            ok = (len(parts) == 2 and parts[0] == str(year)) if nested else len(parts) == 1
            if ok and parts[-1] != "":
                kept[(archive, p)] = members[(archive, p)]
    return kept


def csv_members(members):
    return {k: v for k, v in kept_members(members).items() if k[1].split("/")[-1].lower().endswith("csv")}


def number(text):
    if text is None:
        return None
    t = text.replace(",", ".")
    if not re.match(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$", t):
        return None
    return float(t)


def timestamp(d, t):
    if d is None or t is None:
        return None
    d = d.strip().replace("/", "-")
    t = t.replace(" UTC", "").strip().replace(":", "")
    if not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", d) or not re.match(r"^\d{4}$", t):
        return None
    try:
        y, mo, da = (int(x) for x in d.split("-"))
        return datetime(y, mo, da, int(t[:2]), int(t[2:]))
    except ValueError:
        return None


def parse_member(content: bytes):
    text = content.decode("cp1252", errors="replace")
    lines = re.split(r"\r?\n", text)
    code = None
    if len(lines) > 3:
        parts = lines[3].split(";")
        code = parts[1] if len(parts) > 1 else None
    header = lines[8].split(";")[:19] if len(lines) > 8 else []
    header = header + [None] * (19 - len(header))
    names = [HEADER_NAMES.get(h, h) if h is not None else None for h in header]
    pos = {}
    for i, n in enumerate(names):
        if n is not None and n not in pos:
            pos[n] = i
    rows = []
    for idx in range(9, len(lines)):
        line = lines[idx]
        if line == "":
            continue
        fields = line.split(";")

        def field(name):
            i = pos.get(name)
            return fields[i] if i is not None and i < len(fields) else None

        values = {m: number(field(m)) for m in MEASURES}
        rows.append(
            {
                "line_number": idx + 1,
                "fields": [fields[i] if i < len(fields) else None for i in range(19)],
                "raw_time": field("time"),
                "raw": {n: field(n) for n in ("date", "time", *MEASURES)},
                "date": timestamp(field("date"), field("time")),
                **values,
            }
        )
    return code, header, names, rows


def reading_key(r):
    return (r["date"], *[r[m] for m in MEASURES])


def clean(path: str):
    out = []
    for (archive, member), (year, content) in csv_members(load_members(path)).items():
        code, _, _, rows = parse_member(content)
        seen = set()
        for r in rows:
            if r["total_precipitation"] == -9999.0:
                continue
            if r["date"] is None or any(r[m] is None for m in MEASURES):
                continue
            k = reading_key(r)
            if k in seen:
                continue
            seen.add(k)
            out.append((member, code, r["date"], *[r[m] for m in MEASURES], year))
    return out


def quality_report(path: str):
    out = []
    for (archive, member), (year, content) in csv_members(load_members(path)).items():
        code, _, _, rows = parse_member(content)
        failed = repeated = incomplete = kept = 0
        seen = set()
        for r in rows:
            if r["total_precipitation"] == -9999.0:
                failed += 1
                continue
            k = reading_key(r)
            if k in seen:
                repeated += 1
                continue
            seen.add(k)
            if r["date"] is None or any(r[m] is None for m in MEASURES):
                incomplete += 1
            else:
                kept += 1
        out.append((archive, member, code, len(rows), failed, repeated, incomplete, kept))
    return out


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
