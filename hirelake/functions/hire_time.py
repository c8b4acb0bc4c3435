"""Hire-time text: the reports' strict format, the API's ISO 8601 rule and a
parser from any accepted ISO form to one UTC instant.

Everything here is a plain Column expression, so it stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The reports' format, yyyy-MM-ddTHH:mm:ssZ, with two-digit fields and a real
# time of day. The calendar date itself is checked by building the value.
STRICT_RE = r"^(?!0000)\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"

# The API's ISO 8601 rule: a date, optionally any one separator character
# and an hour, optional minutes, optional seconds with an optional fraction,
# then an optional 'Z' or +HH:mm / -HH:mm offset. Groups: 1-3 date, 4 hour,
# 5 minute, 6 second, 7 fraction, 8 zone, 9 sign, 10 zone hour, 11 zone minute.
ISO_RE = (r"(?s)^(?!0000)(\d{4})-(\d{2})-(\d{2})"
          r"(?:.([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
          r"(Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?\z")


def _int(c: Column) -> Column:
    return c.cast("int")


def strict_hire_ts(text: Column) -> Column:
    """TIMESTAMP_NTZ (UTC) for text in the strict format, else NULL."""
    return F.when(
        text.rlike(STRICT_RE),
        F.try_make_timestamp_ntz(
            _int(F.substring(text, 1, 4)), _int(F.substring(text, 6, 2)),
            _int(F.substring(text, 9, 2)), _int(F.substring(text, 12, 2)),
            _int(F.substring(text, 15, 2)), F.substring(text, 18, 2).cast("decimal(8,6)")))


def _date_ok(text: Column) -> Column:
    return F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)), _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)), F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def iso_ok(text: Column) -> Column:
    """True when the API's ISO 8601 check accepts the text (NULL for NULL)."""
    return F.when(text.isNull(), None).otherwise(
        F.coalesce(text.rlike(ISO_RE) & _date_ok(text), F.lit(False)))


def strict_ok(text: Column) -> Column:
    """True when the reports can parse the text (NULL for NULL)."""
    return F.when(text.isNull(), None).otherwise(strict_hire_ts(text).isNotNull())


def _iso_parts(text: Column, frac: Column) -> tuple[Column, Column]:
    """(local wall-clock time, zone text) of an accepted ISO text whose
    fraction digits are ``frac``."""
    def at(pos: int, n: int) -> Column:
        return F.substring(text, pos, n)

    has_hour = F.length(text) >= 13
    has_min = has_hour & (at(14, 1) == ":")
    has_sec = has_min & (at(17, 1) == ":")
    time_end = (F.when(has_sec, F.lit(19) + F.when(frac != "", F.length(frac) + 1).otherwise(0))
                .when(has_min, F.lit(16)).when(has_hour, F.lit(13)).otherwise(F.lit(10)))
    zone = F.substring(text, time_end + 1, 6)
    seconds = F.concat(F.when(has_sec, at(18, 2)).otherwise(F.lit("00")), F.lit("."),
                       F.rpad(F.substring(frac, 1, 6), 6, "0"))
    local = F.try_make_timestamp_ntz(
        _int(at(1, 4)), _int(at(6, 2)), _int(at(9, 2)),
        F.when(has_hour, _int(at(12, 2))).otherwise(F.lit(0)),
        F.when(has_min, _int(at(15, 2))).otherwise(F.lit(0)), seconds.cast("decimal(8,6)"))
    return local, zone


def _apply_zone(local: Column, zone: Column) -> Column:
    has_offset = F.length(zone) == 6
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(has_offset, sign * (_int(F.substring(zone, 2, 2)) * 60
                                            + _int(F.substring(zone, 5, 2)))).otherwise(0)
    return F.timestamp_add("MINUTE", -offset_min, local)


# Fraction digits after the seconds of an ISO text ('' when there are none).
FRACTION_RE = r"(?s)^.{19}\.(\d+)"


def iso_to_timestamp(text: Column) -> Column:
    """The UTC instant of an ISO 8601 text accepted by :func:`iso_ok`.

    A date alone is midnight, missing minutes or seconds are 0, fractions are
    cut (not rounded) to microseconds, no zone or 'Z' means UTC and an offset
    is subtracted. Texts the rule rejects give NULL.

    Once the rule has accepted a text its fields sit at fixed places, so
    they are taken by position; only the fraction's length needs a pattern.
    For whole tables prefer :func:`with_iso_timestamp`, which computes each
    intermediate once per row.
    """
    local, zone = _iso_parts(text, F.regexp_extract(text, FRACTION_RE, 1))
    return F.when(iso_ok(text), _apply_zone(local, zone))


def with_iso_timestamp(df: DataFrame, column: str = "datetime", out: str = "hire_ts",
                       only_valid: bool = False) -> DataFrame:
    """Add ``out``, the UTC instant of ISO text column ``column`` (NULL where
    the ISO rule rejects the text); with ``only_valid`` keep only rows the
    rule accepts. Intermediate parts are separate columns, so each is
    computed once per row."""
    text = F.col(column)
    staged = df.withColumn("_iso_ok", iso_ok(text))
    if only_valid:
        staged = staged.where("_iso_ok")
    staged = staged.withColumn("_iso_frac", F.regexp_extract(text, FRACTION_RE, 1))
    local, zone = _iso_parts(text, F.col("_iso_frac"))
    staged = staged.withColumn("_iso_local", local).withColumn("_iso_zone", zone)
    return (staged.withColumn(out, F.when(F.col("_iso_ok"),
                                          _apply_zone(F.col("_iso_local"), F.col("_iso_zone"))))
            .drop("_iso_ok", "_iso_frac", "_iso_local", "_iso_zone"))


def format_class(text: Column) -> Column:
    """'null', 'strict', 'iso_other' or 'invalid'."""
    return (F.when(text.isNull(), "null")
            .when(strict_hire_ts(text).isNotNull(), "strict")
            .when(iso_ok(text), "iso_other")
            .otherwise("invalid"))


def with_strict_hire_ts(hires: DataFrame, column: str = "datetime",
                        out: str = "hire_ts") -> DataFrame:
    """Keep rows whose hire time is in the strict format, adding ``hire_ts``.

    The reports read only these rows; other texts are left out rather than
    failing the whole query.
    """
    return hires.withColumn(out, strict_hire_ts(F.col(column))).where(F.col(out).isNotNull())
