"""Big-endian byte codecs for the keyed cell layout, as Column expressions.

A wide-column store keeps ids as 8-byte and scores as 4-byte big-endian two's
complement, averages as 8-byte IEEE-754 doubles and strings as UTF-8. These
helpers build and read those byte strings with hex/unhex/conv, so they stay in
the JVM and in whole-stage codegen where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The row key of the single metric row, as UTF-8 text.
METRIC_ROW_KEY = "analytics"


def long_to_bytes(value: Column) -> Column:
    """8-byte big-endian two's complement of a bigint (hex of a negative long has 16 digits)."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def int_to_bytes(value: Column) -> Column:
    """4-byte big-endian two's complement of an int: the low 8 hex digits of its 64-bit form."""
    return F.unhex(F.substring(F.lpad(F.hex(value.cast("bigint")), 16, "0"), 9, 8))


def double_to_bytes(value: Column) -> Column:
    """8-byte big-endian IEEE-754 bits of a double."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), value.cast("double"))
    return long_to_bytes(bits.cast("bigint"))


def string_to_bytes(value: Column) -> Column:
    return F.encode(value, "UTF-8")


def _unsigned_word(hex_digits: Column) -> Column:
    """Unsigned value of 8 hex digits (one 4-byte word); never overflows a bigint."""
    return F.conv(hex_digits, 16, 10).cast("bigint")


def _signed_word(hex_digits: Column) -> Column:
    word = _unsigned_word(hex_digits)
    return F.when(word >= F.lit(2**31), word - F.lit(2**32)).otherwise(word)


def bytes_to_long(value: Column) -> Column:
    """Signed big-endian reading of exactly 8 bytes; NULL for any other length.

    Read as two 4-byte words so no intermediate value leaves the bigint range.
    """
    digits = F.hex(value)
    high = _signed_word(F.substring(digits, 1, 8))
    low = _unsigned_word(F.substring(digits, 9, 8))
    return F.when(F.octet_length(value) == 8, high * F.lit(2**32) + low)


def bytes_to_int(value: Column) -> Column:
    """Signed big-endian reading of exactly 4 bytes; NULL for any other length."""
    return F.when(F.octet_length(value) == 4, _signed_word(F.substring(F.hex(value), 1, 8)).cast("int"))


def bytes_to_double(value: Column) -> Column:
    """IEEE-754 double from exactly 8 big-endian bytes; NULL for any other length."""
    as_double = F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bytes_to_long(value))
    return F.when(F.octet_length(value) == 8, as_double.cast("double"))


def bytes_to_string(value: Column) -> Column:
    """The bytes as UTF-8 text, with U+FFFD for what is not valid."""
    return F.make_valid_utf8(value.cast("string"))


def metric_row_key() -> Column:
    return F.encode(F.lit(METRIC_ROW_KEY), "UTF-8")
