"""Schemas, constants and the copy request model."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The four cell types a store knows: a value and the three delete markers.
PUT = "Put"
DELETE = "Delete"
DELETE_COLUMN = "DeleteColumn"
DELETE_FAMILY = "DeleteFamily"
CELL_TYPES = (PUT, DELETE, DELETE_COLUMN, DELETE_FAMILY)
MARKER_TYPES = (DELETE, DELETE_COLUMN, DELETE_FAMILY)

# Largest signed 64-bit value; a version at or above it is not a real timestamp.
MAX_TS = 9223372036854775807

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value", "seq"]
COORDINATE = ["row_key", "family", "qualifier", "ts", "cell_type"]
COLUMN_KEY = ["row_key", "family", "qualifier"]
VISIBLE_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
TYPED_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value"]

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("ts", T.LongType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("seq", T.LongType()),
    ]
)

EDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("write_time", T.TimestampType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("ts", T.LongType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("region_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("start_key", T.BinaryType()),
        T.StructField("end_key", T.BinaryType()),
        T.StructField("state", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("created_ms", T.LongType()),
    ]
)

EDIT_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("write_time", T.TimestampType()),
        T.StructField("family", T.StringType()),
        T.StructField("cell_type", T.StringType()),
    ]
)

FAMILY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("max_versions", T.IntegerType()),
        T.StructField("ttl_seconds", T.LongType()),
        T.StructField("compression", T.StringType()),
    ]
)

COPY_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("start_row", T.StringType()),
        T.StructField("stop_row", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("families", T.StringType()),
        T.StructField("versions", T.IntegerType()),
        T.StructField("all_cells", T.BooleanType()),
        T.StructField("salt_bytes", T.IntegerType()),
        T.StructField("salt_mode", T.StringType()),
        T.StructField("region_split", T.IntegerType()),
        T.StructField("markers_as_puts", T.BooleanType()),
    ]
)

SALT_MODES = ("key", "running")


# Ignored around names in copy requests.
WHITE_SPACE = " \t\n\r\v\f"


def to_key(bound: str | bytes | bytearray | None) -> bytes | None:
    """A key bound as bytes: text is UTF-8 encoded, ``None`` and empty stay unbounded."""
    if bound is None:
        return None
    data = bound.encode("utf-8") if isinstance(bound, str) else bytes(bound)
    return data or None


@dataclass(frozen=True)
class CopySpec:
    """What a copy reads and how it rewrites it.

    ``families`` maps source family to destination family; ``None`` copies
    every family under its own name.  Bounds are half-open and ``None`` is
    unbounded.  ``versions=None`` keeps every version.
    """

    start_row: str | bytes | None = None
    stop_row: str | bytes | None = None
    start_time: int | None = None
    end_time: int | None = None
    families: tuple[tuple[str, str], ...] | None = None
    versions: int | None = 1
    all_cells: bool = False
    salt_bytes: int | None = None
    salt_mode: str = "key"
    boundaries: tuple[bytes, ...] | None = field(default=None)
    region_split: int | None = None
    markers_as_puts: bool = False

    def __post_init__(self) -> None:
        if self.start_time is not None and self.end_time is not None and self.start_time > self.end_time:
            raise ValueError(f"start_time {self.start_time} is after end_time {self.end_time}")
        if self.versions is not None and self.versions < 1:
            raise ValueError(f"versions must be at least 1, got {self.versions}")
        if self.salt_bytes is not None and not 1 <= self.salt_bytes <= 4:
            raise ValueError(f"salt_bytes must be 1 to 4, got {self.salt_bytes}")
        if self.salt_mode not in SALT_MODES:
            raise ValueError(f"salt_mode must be one of {SALT_MODES}, got {self.salt_mode!r}")

    @staticmethod
    def parse_families(text: str | None) -> tuple[tuple[str, str], ...] | None:
        """Parse ``"a,b:c"`` into ``(("a", "a"), ("b", "c"))``; ``None`` means all families."""
        if text is None:
            return None
        pairs = []
        for item in text.split(","):
            src, sep, dst = item.partition(":")
            src = src.strip(WHITE_SPACE)
            pairs.append((src, dst.strip(WHITE_SPACE) if sep else src))
        return tuple(pairs)

    @property
    def source_families(self) -> list[str] | None:
        return None if self.families is None else sorted({s for s, _ in self.families})

    @property
    def every_cell(self) -> bool:
        """Whether each cell in scope is copied to a coordinate of its own, so that repeats can be resolved afterwards."""
        targets = [d for _, d in self.families or ()]
        keyed = self.salt_bytes is None or self.salt_mode == "key"
        whole = self.all_cells and self.versions is None and not self.markers_as_puts
        return whole and keyed and len(set(targets)) == len(targets)

    @property
    def rename_map(self) -> dict[str, str]:
        return {} if self.families is None else {s: d for s, d in self.families if s != d}
