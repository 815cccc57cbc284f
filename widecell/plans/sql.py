"""Shared building blocks of the reference SQL that states what each job returns.

The statements are plain SQL over the stored tables registered as views
under their names; tests run them on an embedded engine and compare them
with the Spark jobs.  They spell each rule out directly (``NOT EXISTS`` for
hidden puts, a running window for versions) rather than mirroring the Spark
plans.
"""

VALID_SOURCE = """
valid AS (
  SELECT * FROM source_cells
  WHERE row_key IS NOT NULL AND octet_length(row_key) > 0
    AND family IS NOT NULL AND length(family) > 0
    AND ts IS NOT NULL AND ts >= 0 AND ts < 9223372036854775807
    AND cell_type IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily')
    AND value IS NOT NULL
)"""

DEDUP = """
dedup AS (
  SELECT row_key, family, qualifier, ts, cell_type, arg_max(value, seq) AS value, max(seq) AS seq
  FROM valid GROUP BY row_key, family, qualifier, ts, cell_type
)"""

LIVE = """
live AS (
  SELECT p.row_key, p.family, p.qualifier, p.ts, p.value, p.seq FROM dedup p
  WHERE p.cell_type = 'Put' AND NOT EXISTS (
    SELECT 1 FROM dedup m
    WHERE m.row_key = p.row_key AND m.family = p.family AND (
      (m.cell_type = 'Delete' AND m.qualifier = p.qualifier AND m.ts = p.ts)
      OR (m.cell_type = 'DeleteColumn' AND m.qualifier = p.qualifier AND m.ts >= p.ts)
      OR (m.cell_type = 'DeleteFamily' AND m.ts >= p.ts)))
)"""

NEWEST = """
newest AS (
  SELECT row_key, family, qualifier, ts, value FROM live
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
)"""

SCAN_CTES = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, NEWEST])


def crc32_sql(hex_expr: str) -> str:
    """CRC-32 (zlib/PNG) of the bytes whose upper-case hex is ``hex_expr``, bit by bit.

    For reference queries only: it is slow, so use it on keys, not values.
    """
    h = hex_expr
    return (
        "xor(list_reduce("
        f"list_transform(range(0, length({h}) * 4), "
        f"lambda i: (('0x' || substr({h}, 2 * (i // 8) + 1, 2))::BIGINT >> (i % 8)) & 1), "
        "lambda acc, b: xor(acc >> 1, (xor(acc, b) & 1) * 3988292384), "
        "4294967295::BIGINT), 4294967295)"
    )


VALID_DEST = VALID_SOURCE.replace("valid AS", "dest_valid AS").replace("FROM source_cells", "FROM dest_cells")


def scan_ctes(prefix: str, source: str) -> str:
    """Deduplicate, apply deletes and keep the newest put per column of CTE ``source``,
    as CTEs ``{prefix}_dedup``, ``{prefix}_live`` and ``{prefix}_newest``."""
    return (
        DEDUP.replace("dedup AS", f"{prefix}_dedup AS").replace("FROM valid", f"FROM {source}")
        + ","
        + LIVE.replace("live AS", f"{prefix}_live AS").replace("FROM dedup", f"FROM {prefix}_dedup")
        + ","
        + NEWEST.replace("newest AS", f"{prefix}_newest AS").replace("FROM live", f"FROM {prefix}_live")
    )


# The cells the standard copy writes: families d, tx (as orders), ui and err, newest live put.
COPIED = """
copied AS (
  SELECT row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, value
  FROM newest WHERE family IN ('d', 'tx', 'ui', 'err')
)"""

# The destination's default scan over the copied families.
ACTUAL = """
actual AS (
  SELECT row_key, family, qualifier, ts, value FROM dest_newest WHERE family IN ('d', 'orders', 'ui', 'err')
)"""

EXPECTED_AND_ACTUAL = (
    "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, NEWEST, COPIED, VALID_DEST, scan_ctes("dest", "dest_valid"), ACTUAL])
)
