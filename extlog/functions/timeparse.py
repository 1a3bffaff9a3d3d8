"""Date and time expressions for log records and #Date directives.

Formats: a date is ``yyyy-MM-dd`` (years 0001-9999), a time is
``HH:mm[:ss[.S]]`` with a two-digit hour and exactly one fraction digit, and a
#Date value is both joined by one space.  Near-valid values resolve the way a
lenient calendar does: a day of 29-31 past the month's end becomes its last day
and ``24:00`` is midnight.  In a record ``24:00`` keeps its date; in a #Date it is
midnight of the next day.  Anything else out of range (month 13, day 32,
``24:01``, second 60) is invalid and gives null.

Local times stay ``TIMESTAMP_NTZ`` until a zone is applied, so the session time
zone never changes them.  All parts use ``try_`` casts, so bad input gives null
instead of failing a task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9])?)?\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIRECTIVE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9])?)?\z"

def _one_day() -> Column:
    return F.make_dt_interval(F.lit(1))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(s: Column) -> Column:
    return s.try_cast("int")


def _time_parts(t: Column):
    ok = F.coalesce(t.rlike(_TIME_SHAPE), F.lit(False))
    h = _int(F.substring(t, 1, 2))
    m = _int(F.substring(t, 4, 2))
    s = F.when(F.length(t) >= 8, _int(F.substring(t, 7, 2))).otherwise(F.lit(0))
    f = F.when(F.length(t) == 10, _int(F.substring(t, 10, 1))).otherwise(F.lit(0))
    in_range = (h <= 23) & (m <= 59) & (s <= 59)
    end_of_day = (h == 24) & (m == 0) & (s == 0) & (f == 0)
    valid = ok & F.coalesce(in_range | end_of_day, F.lit(False))
    return valid, h, m, s, f, end_of_day


def time_of_day(t) -> Column:
    """Time since midnight as ``INTERVAL DAY TO SECOND``; ``24:00`` is 0; null when invalid."""
    t = _col(t)
    valid, h, m, s, f, _ = _time_parts(t)
    secs = (s * 10 + f).cast("decimal(18,6)") / 10
    return F.when(valid, F.make_dt_interval(F.lit(0), h % 24, m, secs.cast("decimal(18,6)")))


def is_end_of_day(t) -> Column:
    """True for a valid ``24:00`` time (with zero seconds and fraction)."""
    valid, _, _, _, _, end_of_day = _time_parts(_col(t))
    return valid & end_of_day


def parse_date(d) -> Column:
    """A ``yyyy-MM-dd`` value as DATE, clamping days 29-31 to the month's end; null when invalid."""
    d = _col(d)
    ok = F.coalesce(d.rlike(_DATE_SHAPE), F.lit(False))
    y = _int(F.substring(d, 1, 4))
    mo = _int(F.substring(d, 6, 2))
    day = _int(F.substring(d, 9, 2))
    valid = ok & F.coalesce((y >= 1) & (mo >= 1) & (mo <= 12) & (day >= 1) & (day <= 31), F.lit(False))
    first = F.try_make_timestamp_ntz(y, mo, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(valid, F.least(F.date_add(first, day - 1), F.last_day(first)))


def local_timestamp(date_col, time_col) -> Column:
    """Local ``TIMESTAMP_NTZ`` of a record's date and time values; ``24:00`` keeps its date."""
    d = parse_date(date_col)
    tod = time_of_day(time_col)
    return d.cast("timestamp_ntz") + tod


def parse_directive_datetime(v) -> Column:
    """A #Date value as ``TIMESTAMP_NTZ``; ``24:00`` is midnight of the next day; null when invalid."""
    v = _col(v)
    ok = F.coalesce(v.rlike(_DIRECTIVE_SHAPE), F.lit(False))
    date_part = F.substring(v, 1, 10)
    time_part = F.substring(v, 12, 10)
    d = parse_date(date_part)
    tod = time_of_day(time_part)
    base = d.cast("timestamp_ntz") + tod
    return F.when(ok, F.when(is_end_of_day(time_part), base + _one_day()).otherwise(base))


def directive_time_of_day(directive) -> Column:
    """Time of day of a #Date timestamp, as an interval."""
    directive = _col(directive)
    return directive - directive.cast("date").cast("timestamp_ntz")


def rolled_local_time(directive, tod) -> Column:
    """Date a time-only record from its governing #Date.

    The record takes the directive's date, plus one day when its time of day is
    strictly earlier than the directive's own time of day.  Equal times do not roll
    over and at most one day is added.
    """
    directive, tod = _col(directive), _col(tod)
    day = directive.cast("date").cast("timestamp_ntz")
    rolled = F.when(tod < directive_time_of_day(directive), day + _one_day()).otherwise(day)
    return rolled + tod


def to_instant(local_time, zone) -> Column:
    """Read a local ``TIMESTAMP_NTZ`` in a zone (region name or offset; null means UTC).

    A time in a daylight-saving gap moves forward by the gap, and an ambiguous time
    takes the earlier instant.  An unknown zone fails the job.
    """
    lt = _col(local_time)
    zone = F.coalesce(_col(zone), F.lit("UTC"))
    return F.make_timestamp(
        F.year(lt), F.month(lt), F.dayofmonth(lt), F.hour(lt), F.minute(lt),
        F.extract(F.lit("SECOND"), lt), zone,
    )


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts) -> Column:
    """An instant truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3_600_000_000)


def utc_floor(ts, seconds: int) -> Column:
    """An instant truncated to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def utc_text(ts) -> Column:
    """An instant as ``yyyy-MM-dd'T'HH:mm:ss.S'Z'`` in UTC, tenths truncated; null stays null."""
    ts = _col(ts)
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    in_day = micros - F.floor(micros / 86_400_000_000) * 86_400_000_000
    h = F.floor(in_day / 3_600_000_000)
    m = F.floor(in_day / 60_000_000) % 60
    s = F.floor(in_day / 1_000_000) % 60
    tenth = F.floor(in_day / 100_000) % 10
    text = F.format_string("%sT%02d:%02d:%02d.%dZ", F.date_format(day, "yyyy-MM-dd"), h, m, s, tenth)
    return F.when(ts.isNotNull(), text)
