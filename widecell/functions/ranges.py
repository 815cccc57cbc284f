"""Key-range arithmetic on region boundaries.

Region catalogs are small metadata (one row per region), so the cut points
are computed in plain Python; the per-cell lookup is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from widecell.functions.keys import key_lit

# With more boundaries than this, keys are matched by a sort instead of a search inside the plan.
MAX_INLINE_BOUNDARIES = 10_000


def cut_points(start: bytes | None, end: bytes | None, n: int) -> list[bytes]:
    """Cut ``[start, end)`` into ``n + 1`` ranges of equal key width.

    An empty end becomes ``0xFF`` repeated to the start's length (``00`` to
    ``FF`` when both are empty).  The shorter bound is right-padded with
    ``0x00``, both are read as big-endian integers ``A`` and ``B``, and the cuts
    are ``A + i * ((B - A) // (n + 1))`` for ``i = 1..n`` at the padded width.
    A range too narrow to cut (step 0) or ``n <= 0`` gives no cuts.
    """
    if n is None or n <= 0:
        return []
    s = bytes(start or b"")
    e = bytes(end or b"")
    if not s and not e:
        s, e = b"\x00", b"\xff"
    elif not e:
        e = b"\xff" * len(s)
    width = max(len(s), len(e))
    a = int.from_bytes(s.ljust(width, b"\x00"), "big")
    b = int.from_bytes(e.ljust(width, b"\x00"), "big")
    step = (b - a) // (n + 1)
    if step <= 0:
        return []
    return [(a + i * step).to_bytes(width, "big") for i in range(1, n + 1)]


def sub_ranges(start: bytes | None, end: bytes | None, n: int) -> list[tuple[bytes, bytes]]:
    """The ranges between ``start``, the cut points and ``end`` (empty = unbounded)."""
    points = [bytes(start or b"")] + cut_points(start, end, n) + [bytes(end or b"")]
    return list(zip(points[:-1], points[1:]))


def range_index(key: Column, boundaries: Sequence[bytes]) -> Column:
    """Number of ``boundaries`` that are ``<= key`` (unsigned byte order).

    ``boundaries`` must be sorted and distinct.  The lookup is a balanced
    binary search written as nested ``CASE WHEN``, so each cell costs
    ``log2(len(boundaries))`` comparisons and the plan stays in generated code.
    """
    bounds = [bytes(b) for b in boundaries]
    if len(bounds) > MAX_INLINE_BOUNDARIES:
        raise ValueError(f"{len(bounds)} boundaries are too many to inline")
    if any(x >= y for x, y in zip(bounds, bounds[1:])):
        raise ValueError("boundaries must be sorted and distinct")

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= key_lit(bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(bounds)).cast("int")
