"""Integer readings of text fields for the three parsing dialects.

* lenient: the leading number of a field, hex after ``0x``, else null;
* strict: the whole field must be an integer (digit groups may be joined by
  single underscores), otherwise the row is an error;
* typed CSV: exactly an optional sign and ASCII digits within 32 bits, else null.

All patterns anchor the end with ``\\z``: Java's ``$`` would also match before a
trailing line terminator such as a CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.text import _col

STRICT_INT_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*\z"
CSV_INT_PATTERN = r"^[+-]?[0-9]+\z"
_HEX_PREFIX = r"^[+-]?0[xX]"
_HEX_DIGITS = r"^[+-]?0[xX]([0-9a-fA-F]+)"
_DECIMAL_PREFIX = r"^[+-]?[0-9]+"


def to_int_prefix(c: Column | str) -> Column:
    """Leading integer of a trimmed field as BIGINT, or null.

    After an optional sign, ``0x``/``0X`` starts a hexadecimal number made of the
    hex digits that follow; otherwise the longest run of ASCII digits counts.
    No digits, or a value outside 64 bits, gives null.  Examples: ``92000junk`` →
    92000, ``12.9`` → 12, ``0x1A`` → 26, ``1_000`` → 1, ``+07`` → 7, ``NULL`` → null.
    """
    s = _col(c)
    negative = s.startswith("-")
    hex_digits = F.regexp_extract(s, _HEX_DIGITS, 1)
    significant = F.regexp_replace(hex_digits, "^0+", "")
    hex_magnitude = (
        F.when(hex_digits == "", F.lit(None).cast("decimal(20,0)"))
        .when(significant == "", F.lit(0).cast("decimal(20,0)"))
        .when(F.length(significant) <= 16, F.conv(significant, 16, 10).cast("decimal(20,0)"))
    )
    hex_value = F.when(negative, -hex_magnitude).otherwise(hex_magnitude).try_cast("bigint")
    decimal_value = F.regexp_extract(s, _DECIMAL_PREFIX, 0).try_cast("bigint")
    return F.when(s.rlike(_HEX_PREFIX), hex_value).otherwise(decimal_value)


def is_strict_int(c: Column | str) -> Column:
    """True when a trimmed field is a whole integer within 64 bits (underscores between digit groups allowed)."""
    s = _col(c)
    return F.coalesce(
        s.rlike(STRICT_INT_PATTERN) & F.regexp_replace(s, "_", "").try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def to_int_strict(c: Column | str) -> Column:
    """Value of a strict integer field as BIGINT; null unless :func:`is_strict_int` holds."""
    s = _col(c)
    return F.when(is_strict_int(s), F.regexp_replace(s, "_", "").try_cast("bigint"))


def is_csv_int32(c: Column | str) -> Column:
    """True when a raw CSV field is exactly an optional sign and ASCII digits within 32 bits."""
    s = _col(c)
    return F.coalesce(s.rlike(CSV_INT_PATTERN) & s.try_cast("int").isNotNull(), F.lit(False))


def csv_int32(c: Column | str) -> Column:
    """Typed-CSV reading of a raw field as INT: the value, or null for anything else."""
    s = _col(c)
    return F.when(is_csv_int32(s), s.try_cast("int"))
