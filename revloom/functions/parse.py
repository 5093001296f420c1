"""Parsing of CRM property text into typed values.

CRM exports deliver every property as text.  These expressions type it with
strict patterns first, so that Spark's lenient casts (which accept leading
spaces, a bare year, ``yes`` as true and so on) never widen what counts as a
valid value.

Each function takes a column name or a ``Column``.  For a name the
expression is written as Spark SQL text and parsed once on the JVM side,
which keeps plan building cheap for the wide conforming projections; for a
``Column`` the same expression is built with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# ISO-8601 date, or date and time with optional seconds, fraction and zone.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
BARE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Epoch milliseconds as text, up to the last one that a timestamp (64-bit microseconds) can hold.
EPOCH_MS_PATTERN = r"^[0-9]+$"
MAX_EPOCH_MS = 9223372036854775

# A time given to the minute, with or without a zone: seconds are added before the cast.
NO_SECONDS_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def parse_optional_number(c: Column | str) -> Column:
    """Text to the nearest double, or null when it is not a plain decimal number."""
    if isinstance(c, str):
        n = _name(c)
        return F.expr(f"CASE WHEN {n} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({n} AS DOUBLE) END")
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_amount(c: Column | str, default: float = 0.0) -> Column:
    """Text to a double where null, '', 'n/a' and any junk become ``default``."""
    return F.coalesce(parse_optional_number(c), F.lit(float(default)))


def parse_flag(c: Column | str) -> Column:
    """True only when the text lower-cases to 'true'; null and junk are false."""
    if isinstance(c, str):
        return F.expr(f"lower(CAST({_name(c)} AS STRING)) <=> 'true'")
    return F.lower(c.cast("string")).eqNullSafe("true")


def parse_tristate_flag(c: Column | str) -> Column:
    """'true' or 'false' in any case to a boolean; anything else stays null."""
    if isinstance(c, str):
        n = f"lower(CAST({_name(c)} AS STRING))"
        return F.expr(f"CASE WHEN {n} = 'true' THEN true WHEN {n} = 'false' THEN false END")
    s = F.lower(c.cast("string"))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def parse_time(c: Column | str) -> Column:
    """ISO-8601 text or epoch-millisecond text to a UTC timestamp.

    A value without a zone is read as UTC; junk such as 'TBD', '31/12/2024',
    '0000-00-00' or '' becomes null.  The session time zone does not matter:
    zone-less values get an explicit 'Z' before the cast.
    """
    if isinstance(c, str):
        n = _name(c)
        m = f"regexp_replace({n}, '{NO_SECONDS_PATTERN}', '$1:00$2')"
        iso_text = (
            f"CASE WHEN {n} RLIKE '{BARE_DATE_PATTERN}' THEN concat({n}, 'T00:00:00Z') "
            f"WHEN {n} RLIKE '{ZONE_PATTERN}' AND {n} RLIKE '[T ]' THEN {m} ELSE concat({m}, 'Z') END"
        )
        return F.expr(
            f"coalesce(CASE WHEN {n} RLIKE '{ISO_PATTERN}' THEN try_cast({iso_text} AS TIMESTAMP) END, "
            f"CASE WHEN {n} RLIKE '{EPOCH_MS_PATTERN}' AND try_cast({n} AS BIGINT) <= {MAX_EPOCH_MS} "
            f"THEN timestamp_millis(try_cast({n} AS BIGINT)) END)"
        )
    bare_date = c.rlike(BARE_DATE_PATTERN)
    has_zone = c.rlike(ZONE_PATTERN) & c.rlike("[T ]")
    m = F.regexp_replace(c, NO_SECONDS_PATTERN, "$1:00$2")
    iso_text = (
        F.when(bare_date, F.concat(c, F.lit("T00:00:00Z")))
        .when(has_zone, m)
        .otherwise(F.concat(m, F.lit("Z")))
    )
    iso = F.when(c.rlike(ISO_PATTERN), iso_text.try_cast("timestamp"))
    millis = c.try_cast("bigint")
    epoch = F.when(c.rlike(EPOCH_MS_PATTERN) & (millis <= MAX_EPOCH_MS), F.timestamp_millis(millis))
    return F.coalesce(iso, epoch)


def currency_code(c: Column | str) -> Column:
    """The deal currency: null or '' means USD; case and spaces are kept."""
    if isinstance(c, str):
        return F.expr(f"coalesce(nullif({_name(c)}, ''), 'USD')")
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("USD"))
