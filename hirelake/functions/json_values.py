"""Checks and coercions of single JSON values held as VARIANT, following the
API's record model: lax integers and strict strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807


def _t(x: Column) -> Column:
    return F.schema_of_variant(x)


def lax_int(x: Column) -> tuple[Column, Column]:
    """(value, error code) of a JSON value read as a 64-bit integer."""
    return lax_int_typed(x, _t(x))


def lax_int_typed(x: Column, t: Column) -> tuple[Column, Column]:
    """(value, error code) of a JSON value read as a 64-bit integer.

    Accepted: a JSON integer, a number with zero fraction, true/false (1/0)
    and a string of an optional '-' and ASCII digits. A whole value outside
    64 bits is 'int_range'; anything else, JSON null included, 'int_type'.
    The value is NULL whenever there is an error. ``t`` is the value's
    ``schema_of_variant``.
    """
    s = F.try_variant_get(x, "$", "string")
    dec = F.try_variant_get(x, "$", "decimal(38,0)")
    dbl = F.try_variant_get(x, "$", "double")
    digits = s.rlike(r"^-?[0-9]+\z")
    whole_dec = t.rlike(r"^DECIMAL\(\d+,0\)$")
    # From 2**53 on every double is whole; floor() would stop at 64 bits.
    whole_dbl = (t == "DOUBLE") & ~F.isnan(dbl) & ((F.abs(dbl) >= float(1 << 53)) | (F.floor(dbl) == dbl))
    dbl_in_range = (dbl >= F.lit(float(LONG_MIN))) & (dbl < F.lit(9.223372036854775808e18))
    dec_in_range = dec.between(F.lit(LONG_MIN).cast("decimal(38,0)"),
                               F.lit(LONG_MAX).cast("decimal(38,0)"))
    value = (F.when(t == "BIGINT", F.try_variant_get(x, "$", "bigint"))
             .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), 1).otherwise(0))
             .when(whole_dec & dec_in_range, dec.cast("bigint"))
             .when(whole_dbl & dbl_in_range, dbl.cast("bigint")))
    string_value = F.when((t == "STRING") & digits, s.try_cast("bigint"))
    value = F.coalesce(value, string_value).cast("bigint")
    out_of_range = ((whole_dec & ~dec_in_range) | (whole_dbl & ~dbl_in_range)
                    | ((t == "STRING") & digits & string_value.isNull()))
    error = (F.when(value.isNotNull(), F.lit(None).cast("string"))
             .when(out_of_range, F.lit("int_range"))
             .otherwise(F.lit("int_type")))
    return value, error


def strict_text(x: Column) -> tuple[Column, Column]:
    """(value, error code) of a JSON value that must be a string."""
    return strict_text_typed(x, _t(x))


def strict_text_typed(x: Column, t: Column) -> tuple[Column, Column]:
    """As :func:`strict_text`, given the value's ``schema_of_variant``."""
    ok = t == "STRING"
    return (F.when(ok, F.try_variant_get(x, "$", "string")),
            F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("string_type")))
