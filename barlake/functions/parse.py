"""Parsing and cleaning expressions for vendor text and store values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (no-break space included).
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}\x{85}\x{A0}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}]+$"

# YYYY-MM-DD, optionally a space or 'T' and hh:mm:ss[.fraction], optionally 'Z' or +hh:mm / -hh:mm.
# The third group is the fraction cut to microseconds.
_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:(\.\d{1,6})\d*)?)?(?:Z|[+-]\d{2}:\d{2})?\z"

# A plain decimal or scientific number.
_NUMBER_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_NUMBER_PARTS = r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"

_LONG_MIN = -9223372036854775808
_LONG_MAX = 9223372036854775807


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ticker(symbol) -> Column:
    """Symbol trimmed of surrounding white space and upper-cased; NULL when blank."""
    t = F.upper(F.regexp_replace(_col(symbol), _EDGE_SPACE, ""))
    return F.when(t != "", t)


def parse_bar_date(text) -> Column:
    """Bar date text to TIMESTAMP_NTZ, dropping any zone and keeping the written wall time.

    Anything not shaped like an ISO date (with optional time and zone), an impossible
    calendar date, blank or NULL gives NULL.
    """
    c = _col(text)
    day = F.regexp_extract(c, _DATE_TEXT, 1)
    clock = F.regexp_extract(c, _DATE_TEXT, 2)
    stamp = F.concat(day, F.lit(" "), F.when(clock != "", clock).otherwise(F.lit("00:00:00")), F.regexp_extract(c, _DATE_TEXT, 3))
    return F.when(c.rlike(_DATE_TEXT), stamp.try_cast("timestamp_ntz"))


def is_unreadable_date(text) -> Column:
    """Whether a text is neither missing nor blank and yet no bar date."""
    c = _col(text)
    return F.coalesce(F.regexp_replace(c, _EDGE_SPACE, "") != "", F.lit(False)) & parse_bar_date(c).isNull()


def finite(x) -> Column:
    """A DOUBLE unless it is NaN or infinite, which give NULL."""
    c = _col(x)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_price_text(text) -> Column:
    """Price text as a decimal or scientific number; anything else or non-finite gives NULL."""
    c = _col(text)
    x = c.try_cast("double")
    return F.when(c.rlike(_NUMBER_TEXT) & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def _written_whole(c: Column) -> Column:
    """Whether number text has no digits but zeros behind the point, exponent applied."""
    before, behind, exponent = (F.regexp_extract(c, _NUMBER_PARTS, i) for i in (1, 2, 3))
    digits = F.concat(before, behind)
    kept = F.regexp_replace(digits, r"0+\z", "")
    shift = F.when(exponent != "", exponent.try_cast("int")).otherwise(0)
    return (kept == "") | (F.length(behind) - shift <= F.length(digits) - F.length(kept))


def parse_volume_text(text) -> Column:
    """Volume text kept only when it is a whole number within BIGINT range."""
    c = _col(text)
    d = c.try_cast("decimal(38,18)")
    ok = c.rlike(_NUMBER_TEXT) & _written_whole(c) & d.between(_LONG_MIN, _LONG_MAX)
    return F.when(ok, d.cast("long"))


def whole_double_to_long(x) -> Column:
    """A DOUBLE kept as BIGINT only when finite, whole and within BIGINT range."""
    c = _col(x)
    ok = (~F.isnan(c)) & (c == F.floor(c)) & (c >= F.lit(float(_LONG_MIN))) & (c < F.lit(9.223372036854775808e18))
    return F.when(ok, c.cast("long"))


def utc_date(ts) -> Column:
    """Calendar date of a TIMESTAMP instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def ticker_from_file_name(file_name) -> Column:
    """Ticker named by a store file: the file name without its '.parquet' suffix."""
    return F.regexp_replace(_col(file_name), r"\.parquet$", "")
