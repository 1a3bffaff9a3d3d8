"""A line-by-line parser of extended-format logs in plain Python, for tests only.

It walks each file's lines in order the way a single-threaded reader would, so
the distributed plans can be compared with it on small tables.
"""

from __future__ import annotations

import calendar
import re
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

BOM = "﻿"
_DIRECTIVE_SPLIT = re.compile(r": +")
_TIME = re.compile(r"^(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d))?)?$")
_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def java_split(text: str, pattern) -> list[str]:
    """Split like Java's String.split: trailing empty strings are dropped."""
    parts = pattern.split(text) if hasattr(pattern, "split") else re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def directive(line: str):
    parts = java_split(line, _DIRECTIVE_SPLIT)
    return (parts[0], parts[1]) if len(parts) == 2 else (None, None)


def split_record(line: str, sep: str):
    """Values of a record line; None when the quoting is malformed."""
    if '"' not in line:
        return line.split(sep)
    vals, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                break
            vals.append("".join(buf))
            i = k + 1
            if i == n:
                return vals
            if line[i] != sep:
                return None
            i += 1
        else:
            k = line.find(sep, i)
            if k < 0:
                vals.append(line[i:])
                return vals
            vals.append(line[i:k])
            i = k + 1


def parse_date(text):
    m = _DATE.match(text or "")
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= 31:
        return None
    return date(y, mo, min(d, calendar.monthrange(y, mo)[1]))


def parse_time(text):
    """(microseconds since midnight, is 24:00) or None."""
    m = _TIME.match(text or "")
    if not m:
        return None
    h, mi = int(m.group(1)), int(m.group(2))
    s = int(m.group(3) or 0)
    f = int(m.group(4) or 0)
    if h == 24 and mi == 0 and s == 0 and f == 0:
        return 0, True
    if h > 23 or mi > 59 or s > 59:
        return None
    return ((h * 60 + mi) * 60 + s) * 1_000_000 + f * 100_000, False


def parse_directive_date(text):
    if text is None or len(text) < 12 or text[10] != " ":
        return None
    d, t = parse_date(text[:10]), parse_time(text[11:])
    if d is None or t is None:
        return None
    base = datetime(d.year, d.month, d.day) + timedelta(microseconds=t[0])
    return base + timedelta(days=1) if t[1] else base


def to_instant(local: datetime, zone):
    if zone is None or zone == "UTC":
        tz = timezone.utc
    elif re.match(r"^[+-]\d{2}:\d{2}$", zone):
        sign = 1 if zone[0] == "+" else -1
        tz = timezone(sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
    else:
        tz = ZoneInfo(zone)
    return local.replace(tzinfo=tz).astimezone(timezone.utc)


def header(lines: list[str]):
    version = fields = date_value = None
    bad_header_date = False
    end = len(lines)
    for i, line in enumerate(lines):
        if line != "" and not line.startswith("#"):
            end = i
            break
        name, value = directive(line) if line.startswith("#") else (None, None)
        if name == "#Version":
            version = value
        elif name == "#Fields":
            fields = java_split(value, re.compile(r"\s"))
        elif name == "#Date":
            date_value = value
            if parse_directive_date(value) is None:
                bad_header_date = True
    bad_later = any(
        line.startswith("#") and directive(line)[0] == "#Date" and parse_directive_date(directive(line)[1]) is None
        for line in lines[end:]
    )
    return dict(version=version, fields=fields, date_value=date_value, end=end,
                bad_header_date=bad_header_date, bad_later=bad_later)


def violation(h, with_date_field: bool):
    fields = h["fields"] or []
    if h["bad_header_date"]:
        return "BAD_DATE_DIRECTIVE"
    if h["version"] != "1.0":
        return "BAD_VERSION"
    if not fields:
        return "NO_FIELDS"
    if "time" not in fields:
        return "NO_TIME_FIELD"
    if with_date_field and "date" not in fields:
        return "NO_DATE_FIELD"
    if "date" not in fields and h["date_value"] is None:
        return "NO_DATE_SOURCE"
    if h["bad_later"]:
        return "BAD_DATE_DIRECTIVE"
    return None


def entry(line: str, fields: list[str], sep: str, zone, current):
    """(datetime or None, log dict) of one data line under a field list and the #Date in force."""
    values = split_record(line, sep)
    if values is not None and fields and len(values) == len(fields):
        log = dict(zip(fields, values))
        dval, tval = log.pop("date", None), log.pop("time", None)
        t = parse_time(tval)
        if t is not None:
            time = timedelta(microseconds=t[0])
            day = None
            if "date" in fields:
                if (d := parse_date(dval)) is not None:
                    day = datetime(d.year, d.month, d.day)
            elif current is not None:
                day = datetime(current.year, current.month, current.day)
                day += timedelta(days=1) if time < current - day else timedelta(0)
            if day is not None:
                return to_instant(day + time, zone), log
    return None, {"_error": line}


def parse_file(lines: list[str], sep: str, zone, with_date_field: bool, restarts: bool = False):
    """(violation, [(line_no, datetime or None, log dict)]) for one file's lines in order.

    With ``restarts``, a later #Fields line sets the field list of the lines below it.
    """
    lines = list(lines)
    if lines and lines[0].startswith(BOM):
        lines[0] = lines[0][1:]
    h = header(lines)
    v = violation(h, with_date_field)
    if v is not None:
        return v, []
    fields = h["fields"]
    out, current = [], None
    for no, line in enumerate(lines, start=1):
        if line.startswith("#"):
            name, value = directive(line)
            if name == "#Date":
                current = parse_directive_date(value)
            elif name == "#Fields" and restarts and no > h["end"]:
                fields = java_split(value, re.compile(r"\s"))
            continue
        out.append((no, *entry(line, fields, sep, zone, current)))
    return None, out
