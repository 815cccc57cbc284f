"""Byte-level column expressions: CRC-32 salts, big-endian encodings, prefixes.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from widecell.model import to_key


def key_lit(key: str | bytes | bytearray) -> Column:
    """A binary literal; text is encoded as UTF-8."""
    data = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    return F.lit(bytearray(data))


def uint_be_bytes(value: Column, width: int) -> Column:
    """A non-negative integer column as ``width`` big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value), 2 * width, "0"))


def long_be_bytes(value: Column) -> Column:
    """A bigint as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def crc32_be(data: Column) -> Column:
    """The CRC-32 (zlib/PNG checksum) of a binary column as 4 big-endian bytes."""
    return uint_be_bytes(F.crc32(data), 4)


def check_salt_width(n: int) -> None:
    if not isinstance(n, int) or not 1 <= n <= 4:
        raise ValueError(f"salt width must be 1 to 4 bytes, got {n!r}")


def salt_of(key: Column, n: int) -> Column:
    """The low ``n`` bytes, big-endian, of the key's CRC-32."""
    check_salt_width(n)
    return F.substring(crc32_be(key), 5 - n, n)


def salted_key(key: Column, n: int) -> Column:
    """``salt_of(key, n)`` followed by the key itself."""
    return F.concat(salt_of(key, n), key)


def strip_prefix(key: Column, n: int) -> Column:
    """The key without its first ``n`` bytes."""
    return F.substring(key, n + 1, 1 << 30)


def prefix_upper_bound(prefix: bytes) -> bytes | None:
    """The smallest key greater than every key that starts with ``prefix``.

    ``None`` when no such key exists (the prefix is all ``0xFF``).
    """
    data = bytearray(prefix)
    while data and data[-1] == 0xFF:
        data.pop()
    if not data:
        return None
    data[-1] += 1
    return bytes(data)


def has_prefix(key: Column, prefix: str | bytes) -> Column:
    """True when the binary key starts with ``prefix``.

    Expressed as a key range as well, so Parquet row groups outside it are
    skipped by the pushed-down bounds.
    """
    raw = to_key(prefix) or b""
    if not raw:
        return F.lit(True)
    cond = key >= key_lit(raw)
    upper = prefix_upper_bound(raw)
    if upper is not None:
        cond = cond & (key < key_lit(upper))
    return cond & (F.substring(key, 1, len(raw)) == key_lit(raw))


def salted_key_range(key: Column, start: str | bytes | None, stop: str | bytes | None, n: int = 1) -> Column:
    """True for salted keys whose original key lies in ``[start, stop)``; absent bounds are open.

    With one byte of salt this is one key range under each of its 256 values, so Parquet skips all else.  Wider salts
    have too many values for that: the salt is stripped from every key instead.
    """
    check_salt_width(n)
    low, high = to_key(start) or b"", to_key(stop)
    if n > 1:
        original = strip_prefix(key, n)
        return (original >= key_lit(low)) & (F.lit(True) if high is None else original < key_lit(high))
    parts = []
    for salt in (bytes([b]) for b in range(256)):
        end = salt + high if high is not None else prefix_upper_bound(salt)
        parts.append((key >= key_lit(salt + low)) & (F.lit(True) if end is None else key < key_lit(end)))
    while len(parts) > 1:  # a balanced tree of alternatives
        parts = [parts[i] | parts[i + 1] for i in range(0, len(parts), 2)]
    return parts[0]


def cell_crc32() -> Column:
    """CRC-32 of a visible cell's bytes, as an unsigned 32-bit bigint.

    The bytes are: family as UTF-8, one 0x00, qualifier, one 0x00, ``ts`` as
    8 big-endian bytes, value.  Summing it over a row gives an order-free row
    digest.
    """
    zero = F.lit(bytearray(b"\x00"))
    return F.crc32(
        F.concat(F.encode(F.col("family"), "UTF-8"), zero, F.col("qualifier"), zero, long_be_bytes(F.col("ts")), F.col("value"))
    )
