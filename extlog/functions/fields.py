"""Column expressions over entry fields: numbers, status classes, hosts, addresses.

Field values stay verbatim strings in the entries table; these helpers read
them for reports without ever failing on a malformed value.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard extended-log field names used by the reports.
CLIENT_IP = "c-ip"
URI_STEM = "cs-uri-stem"
URI_QUERY = "cs-uri-query"
STATUS = "sc-status"
BYTES = "sc-bytes"
TIME_TAKEN = "time-taken"
METHOD = "cs-method"
USER_AGENT = "cs(User-Agent)"
REFERER = "cs(Referer)"
HOST = "cs-host"
HOST_HEADER = "cs(Host)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get(name: str, log: str = "log") -> Column:
    """A field of the entry map by exact name; null when the record's file lacks it."""
    return F.try_element_at(F.col(log), F.lit(name))


def digits(value) -> Column:
    """A value made only of ASCII digits as BIGINT; null otherwise (or when too large)."""
    v = _col(value)
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint"))


def bytes_or_zero(value) -> Column:
    """Digits-only byte counts, 0 for anything else (for sums)."""
    return F.coalesce(digits(value), F.lit(0).cast("bigint"))


def status_class(value) -> Column:
    """'1xx'..'5xx' for a three-digit status starting 1-5, else 'other'."""
    v = _col(value)
    return F.when(
        F.coalesce(v.rlike(r"^[1-5][0-9][0-9]\z"), F.lit(False)), F.concat(F.substring(v, 1, 1), F.lit("xx"))
    ).otherwise(F.lit("other"))


def status_between(value, low: int, high: int) -> Column:
    """True when the value is a three-digit number in [low, high]."""
    v = _col(value)
    return F.coalesce(v.rlike(r"^[0-9]{3}\z") & (v.try_cast("int") >= low) & (v.try_cast("int") <= high), F.lit(False))


def ascii_lower(value) -> Column:
    """Lower-case ASCII letters only; every other character stays as written."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_col(value), upper, upper.lower())


def referer_host(value) -> Column:
    """Host of an http(s) referer (scheme in any case), lower-cased, ':port' removed; null otherwise."""
    v = _col(value)
    rest = F.regexp_extract(v, r"^(?i:https?)://([^/?#]*)", 1)
    host = F.regexp_replace(rest, r":[0-9]*\z", "")
    return F.when(F.coalesce(v.rlike(r"^(?i:https?)://"), F.lit(False)), ascii_lower(host))


def referer_path(value) -> Column:
    """Path of an http(s) referer: from the first '/' after the host to '?' or '#'; '/' when empty."""
    v = _col(value)
    path = F.regexp_extract(v, r"^(?i:https?)://[^/?#]*([^?#]*)", 1)
    return F.when(F.coalesce(v.rlike(r"^(?i:https?)://"), F.lit(False)), F.when(path == "", F.lit("/")).otherwise(path))


def ipv4_number(value) -> Column:
    """A dotted IPv4 address of four decimal parts 0-255 as a number; null otherwise."""
    v = _col(value)
    ok = F.coalesce(v.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"), F.lit(False))
    parts = F.split(v, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok & F.coalesce(in_range, F.lit(False)), number)



def _nfc_batch(s):
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(value) -> Column:
    """Unicode NFC normal form of a string (Arrow-batched; use on distinct values)."""
    return F.pandas_udf(_nfc_batch, "string")(_col(value))
