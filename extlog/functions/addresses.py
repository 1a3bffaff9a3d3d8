"""Shortened client addresses, for logs that are passed on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import ipv4_number

_GROUP, _BYTE = "[0-9a-f]{1,4}", "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Repetitions are bounded, so that no text makes the matching deep.
_SIDE = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
IPV6 = rf"^(?:(?:{_GROUP}:){{7}}{_GROUP}|{_SIDE}::{_SIDE})\z"
IPV4_TAIL = rf"(?<=:){_BYTE}(?:\.{_BYTE}){{3}}\z"


def ipv6_network(value: Column) -> Column:
    """The first 48 bits of an IPv6 address in shortest lower-case form (``2001:db8:ab::``); null for anything else."""
    v = F.regexp_replace(F.lower(value), IPV4_TAIL, "0:0")
    groups = F.regexp_count(v, F.lit("[0-9a-f]+"))
    valid = v.rlike(IPV6) & (~v.contains("::") | (groups <= 7))
    # Written out in full, of which only the first three groups are read.
    full = F.ltrim(F.replace(v, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), 8 - groups))), F.lit(":"))
    first = F.regexp_replace(F.substring_index(full, ":", 3), "(^|:)0+(?=[0-9a-f])", "$1")
    return F.when(valid, F.concat(F.regexp_replace(first, r"(?:^0|:0)(?::0)*\z", ""), F.lit("::")))


def shortened_address(value: Column) -> Column:
    """An IPv4 address with 0 as its last part, an IPv6 address's first 48 bits, or '-' for anything else."""
    ipv4 = F.when(ipv4_number(value).isNotNull(), F.concat(F.substring_index(value, ".", 3), F.lit(".0")))
    return F.coalesce(ipv4, F.when(value.contains(":"), ipv6_network(value)), F.lit("-"))
