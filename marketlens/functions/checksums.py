"""Checksums for deterministic assignments that must depend only on an ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column

_ADLER_MODULUS = 65521


def adler32(text: ColumnOrName) -> Column:
    """Return the unsigned Adler-32 checksum of a string's UTF-8 bytes (RFC 1950)."""

    def make_state(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    byte_chars = F.split(F.decode(as_column(text).cast("binary"), "ISO-8859-1"), "")
    # The high sum lags the low sum by one byte, so each byte is decoded only once.
    checksum = F.aggregate(
        byte_chars,
        make_state(F.lit(1).cast("long"), F.lit(-1).cast("long")),
        lambda acc, char: make_state(acc.low + F.ascii(char), acc.high + acc.low),
        lambda acc: (acc.high + acc.low) % _ADLER_MODULUS * 65536
        + acc.low % _ADLER_MODULUS,
    )
    return F.when(as_column(text) == "", 1).otherwise(checksum)


def crc32(text: ColumnOrName) -> Column:
    """Return the unsigned CRC-32 checksum of a string's UTF-8 bytes."""
    return F.crc32(as_column(text).cast("binary"))
