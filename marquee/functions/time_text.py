"""Parsing of the lake's time text into wall-clock timestamps.

The lake keeps every time as text, written by several producers.  Accepted
forms:

* ``yyyy-MM-dd`` (two-digit month and day): midnight of that day;
* that date, then ``T`` or one space, then ``HH:mm``, optional ``:ss``,
  optional fraction of 1 to 6 digits, optional ``Z`` or an offset such as
  ``-05:00``: the written wall-clock time; the offset is dropped, not applied;
* digits only: that many seconds after 1970-01-01T00:00:00 UTC, as UTC
  wall clock.

Anything else (empty text, surrounding spaces, one-digit months, bare
times, other date orders, impossible dates, year 0000) gives null.  The result is a
``timestamp_ntz`` and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time of day with optional fraction and zone designator.
# "\z" is the very end of the text: Java's "$" would also accept a text
# that ends in a line break.
ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
EPOCH_PATTERN = r"^\d+\z"



def parse_time_text(text: Column | str) -> Column:
    """Timestamp (``timestamp_ntz``) of a time text, or null when it is not accepted.

    One regular expression checks the layout; the fields then sit at fixed
    positions (``yyyy-MM-dd HH:mm:ss.f``), so they are cut out by position.
    """
    text = F.col(text) if isinstance(text, str) else text

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    has_time = F.length(text) > 10
    has_seconds = F.substring(text, 17, 1) == ":"
    has_fraction = has_seconds & (F.substring(text, 20, 1) == ".")
    fraction = F.when(has_fraction, F.regexp_extract(text, r"^.{20}(\d{1,6})", 1)).otherwise(F.lit("0"))
    whole = F.when(has_seconds, F.substring(text, 18, 2)).otherwise(F.lit("00"))
    seconds = F.concat(whole, F.lit("."), fraction).try_cast("decimal(8,6)")
    zero = F.lit(0)
    # Seconds of 60 would roll into the next minute; they are rejected instead.
    # Years run from 0001 to 9999, the range of the epoch form too.
    iso_value = F.when(
        text.rlike(ISO_TIME_PATTERN) & (whole.try_cast("int") < 60) & (part(1, 4) >= 1),
        F.try_make_timestamp_ntz(
            part(1, 4),
            part(6, 2),
            part(9, 2),
            F.when(has_time, part(12, 2)).otherwise(zero),
            F.when(has_time, part(15, 2)).otherwise(zero),
            seconds,
        ),
    )
    epoch_seconds = F.when(text.rlike(EPOCH_PATTERN), text.try_cast("bigint"))
    # Seconds beyond the timestamp range give null rather than an error.
    epoch_value = F.when(
        epoch_seconds.between(F.lit(-62135596800), F.lit(253402300799)),
        F.timestamp_add("SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )
    return F.coalesce(iso_value, epoch_value)


# The same rule as a DuckDB expression, an independent statement of it that
# the jobs' SQL checks are written with.  RE2's "$" is the very end of the
# text.
_DUCKDB_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?)?$"


def duckdb_time_text(col: str) -> str:
    """DuckDB expression giving the timestamp of the time text in column ``col``, or null."""
    g = f"regexp_extract({col}, '{_DUCKDB_ISO}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f'])"
    return rf"""(CASE
      WHEN regexp_matches({col}, '{_DUCKDB_ISO}') AND NOT starts_with({col}, '0000') THEN try_strptime(
        {g}.y || '-' || {g}.mo || '-' || {g}.d || ' ' || coalesce(nullif({g}.h, ''), '00') || ':' ||
        coalesce(nullif({g}.mi, ''), '00') || ':' || coalesce(nullif({g}.s, ''), '00') || '.' ||
        rpad(coalesce(nullif({g}.f, ''), '0'), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
      WHEN regexp_matches({col}, '^\d+$') AND TRY_CAST({col} AS BIGINT) <= 253402300799
        THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST({col} AS BIGINT))
    END)"""
