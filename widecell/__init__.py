"""widecell: Spark DataFrame operators for versioned wide-column tables.

A table is stored as a long-form *cell dump*: one DataFrame row per cell,
addressed by ``(row_key, family, qualifier, ts, cell_type)``.  The package
provides the scans (key range, time window, families, versions, delete
markers), key transforms (family rename, key salting), key-range
partitioning, merges into a destination table, reports over a table, and
the whole copy job built from those pieces.  Everything is declared with
the DataFrame API so Catalyst plans it and Spark runs it.
"""

from widecell.model import CELL_SCHEMA, CELL_TYPES, CopySpec

__all__ = ["CELL_SCHEMA", "CELL_TYPES", "CopySpec"]
