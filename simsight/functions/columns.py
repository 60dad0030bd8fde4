"""Column expressions for the eSIM feeds.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and never call into Python per row.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Status values that count as an outcome; comparison is exact.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Accepted raw time text: yyyy-MM-dd, 'T' or a space, HH:mm:ss, then an
# optional fraction of up to six digits. Anything else is not a time.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Raw zone-less time text -> TIMESTAMP_NTZ, NULL for anything unparseable.

    The shape check keeps out bare dates and other formats the cast would
    accept; `try_cast` then rejects impossible values such as month 13 or
    30 February without raising under ANSI mode.
    """
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_time_sql(column: str) -> str:
    """DuckDB text of `parse_event_time`, for SQL statements of the same jobs."""
    pattern = EVENT_TIME_PATTERN.removeprefix("^").removesuffix(r"\z")
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') "
        f"THEN TRY_CAST({column} AS TIMESTAMP) END"
    )


def is_success(status="status") -> Column:
    """True when the status is exactly 'SUCCESS' (case and spaces count)."""
    return F.coalesce(_col(status) == F.lit(SUCCESS), F.lit(False))


def is_failed(status="status") -> Column:
    """True when the status is exactly 'FAILED'."""
    return F.coalesce(_col(status) == F.lit(FAILED), F.lit(False))


def percent(part, whole) -> Column:
    """part / whole * 100, dividing first; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100)


def smdp_host(c="smdp_address") -> Column:
    """Provisioning host compared without case or surrounding white space."""
    return F.lower(F.btrim(_col(c), F.lit(" \t\n\v\f\r")))


def model_key(c="device_model") -> Column:
    """Device model folded for comparison: NFC, trimmed, inner white-space runs
    collapsed to one space, lower case; NULL or blank gives NULL.

    Spark has no built-in Unicode normaliser, so NFC runs in an Arrow-batched
    pandas UDF. Callers apply it after pre-aggregating by the raw model, so it
    sees one row per distinct spelling rather than one per order.
    """
    folded = F.lower(F.trim(F.regexp_replace(nfc(_col(c)), r"\s+", " ")))
    return F.when(folded != "", folded)


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string, NULL kept."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def descending_text(c) -> Column:
    """A sort key that orders strings in reverse (smaller text -> larger key)
    and puts NULL below every string, for use inside max()/max_by() keys.

    Each character becomes its negated code point, followed by a terminator
    that is larger than any of them, so a prefix ranks above its extensions.
    """
    text = _col(c)
    negated = F.transform(F.split(text, ""), lambda ch: -F.ascii(ch))
    keyed = F.concat(F.when(text == "", F.array()).otherwise(negated), F.array(F.lit(1)))
    return F.when(text.isNull(), F.array(F.lit(-(2**31)))).otherwise(keyed)


_MICROS_PER_DAY = 86_400_000_000


def as_instant(c) -> Column:
    """Zone-less timestamp -> instant (TIMESTAMP) reading the wall clock as UTC,
    independent of the session time zone. Streaming watermarks and event-time
    windows need instants."""
    ts = _col(c)
    micros = (
        F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + F.second(ts).cast("long") * 1_000_000
        + F.date_format(ts, "SSSSSS").cast("long")
    )
    return F.timestamp_micros(micros)


def as_wall_clock(c) -> Column:
    """Instant -> zone-less UTC wall-clock timestamp (inverse of `as_instant`)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
