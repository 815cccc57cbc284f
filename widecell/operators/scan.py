"""Scan operators: key, time and family filters, versions and delete markers.

Every operator takes and returns a long-form cell DataFrame (one row per
cell).  Filters are narrow and reach the Parquet scan as pushed predicates.
Coordinate dedup, delete resolution and version limits shuffle; they are
written so that no single row, family or column has to fit in one task:

* delete resolution hash-partitions cells on ``(row_key, family, salt)``.
  In hot groups the salt spreads columns over all buckets and the versions
  of one column over some of them.  Column and family markers are first
  aggregated to one maximum per column / family and then copied to the
  buckets that can hold their cells, so puts are shuffled only once;
* version limits are per-column top-n windows that Spark plans with a
  partial group limit before the shuffle, so at most ``n`` versions of a
  column leave each map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widecell.functions.keys import key_lit, salted_key_range, strip_prefix
from widecell.model import (
    COLUMN_KEY,
    COORDINATE,
    DELETE,
    DELETE_COLUMN,
    DELETE_FAMILY,
    PUT,
    TYPED_COLUMNS,
    VISIBLE_COLUMNS,
    to_key,
)

# Delete resolution splits a (row_key, family) group into buckets of about this many cells.
BUCKET_CELLS = 2_000_000
MOST_HOT_GROUPS = 100_000


def filter_row_range(cells: DataFrame, start: str | bytes | None = None, stop: str | bytes | None = None) -> DataFrame:
    """Keep cells with ``start <= row_key < stop`` in unsigned byte order.

    Text bounds are UTF-8 encoded.  An absent or empty bound is unbounded on
    its side; equal bounds keep nothing.
    """
    lo, hi = to_key(start), to_key(stop)
    cond: Column = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("row_key") >= key_lit(lo))
    if hi is not None:
        cond = cond & (F.col("row_key") < key_lit(hi))
    return cells.filter(cond)


def filter_time_range(cells: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Keep cells with ``start <= ts < end``; ``None`` is unbounded.  ``start > end`` is an error."""
    return cells.filter(time_condition(start, end))


def time_condition(start: int | None, end: int | None) -> Column:
    if start is not None and end is not None and start > end:
        raise ValueError(f"time range start {start} is after end {end}")
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(int(start)))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(int(end)))
    return cond


def select_families(cells: DataFrame, families: Iterable[str] | None = None) -> DataFrame:
    """Keep cells whose family is listed, exactly and case-sensitively; ``None`` keeps all."""
    if families is None:
        return cells
    names = sorted(set(families))
    return cells.filter(F.col("family").isin(*names))


# Hash key for resolving repeated coordinates: a hot column still spreads by version.
VERSION_KEY = ["row_key", "family", "qualifier", "ts"]


def by_version(cells: DataFrame) -> DataFrame:
    """Hash-partition on ``(row_key, family, qualifier, ts)`` ahead of a coordinate dedup.

    Repeats are rare, so combining them map-side would sort every value for
    almost no reduction; shuffling first lets the dedup run in one pass per
    partition.
    """
    return cells.repartition(*VERSION_KEY)


def dedup_coordinates(cells: DataFrame) -> DataFrame:
    """One row per coordinate ``(row_key, family, qualifier, ts, cell_type)``, from its highest ``seq``."""
    return by_version(cells).groupBy(*COORDINATE).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    ).select(*COORDINATE, "value", "seq")


def hot_groups(cells: DataFrame, bucket_cells: int = BUCKET_CELLS) -> DataFrame:
    """The ``(row_key, family)`` groups too big for one task, with the buckets to split each into.

    A group is hot when it holds more than ``bucket_cells`` cells and more than its share of all cells if
    ``MOST_HOT_GROUPS`` groups held them equally.  So there are never more than that many, and the list is safe to
    broadcast at any size of the table.  Counting is a partial aggregation, so a hot group is summed inside each task.
    """
    counts = cells.groupBy("row_key", "family").agg(F.count("*").alias("_n"))
    share = counts.agg(F.sum("_n")).scalar() / MOST_HOT_GROUPS
    buckets = F.ceil(F.col("_n") / F.lit(bucket_cells)).cast("int")
    hot = (F.col("_n") > bucket_cells) & (F.col("_n") > share)
    return counts.filter(hot).select("row_key", "family", buckets.alias("_buckets"))


def _with_buckets(df: DataFrame, hot: DataFrame) -> DataFrame:
    joined = df.join(F.broadcast(hot), ["row_key", "family"], "left")
    return joined.withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))


def _column_spread() -> Column:
    """Over how many buckets of its group one column is dealt: about the square root of their number.

    So a column marker has few copies even where a row has millions of deleted columns, and a column with a very
    long history is still split.
    """
    return F.ceil(F.sqrt("_buckets")).cast("int")


def _bucket(step: Column) -> Column:
    """The bucket ``step`` places after the first one of the column."""
    return F.pmod(F.xxhash64("qualifier") + step, F.col("_buckets").cast("long")).cast("int").alias("_salt")


def _salt() -> Column:
    return _bucket(F.pmod(F.xxhash64("ts"), _column_spread().cast("long")))


def _column_buckets(markers: DataFrame) -> DataFrame:
    """Each column marker once for every bucket its column is dealt to."""
    copies = markers.withColumn("_step", F.explode(F.sequence(F.lit(0), _column_spread() - 1)))
    return copies.select("row_key", "family", "qualifier", "_column_ts", _bucket(F.col("_step").cast("long")))


def _every_bucket() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt")


def hidden_flags(
    cells: DataFrame,
    put_filter: Column | None = None,
    bucket_cells: int = BUCKET_CELLS,
) -> DataFrame:
    """Each distinct put with three flags: hidden by a ``Delete``, a ``DeleteColumn``, a ``DeleteFamily``.

    ``cells`` may hold repeated coordinates; each put coordinate counts once
    with the value of its highest ``seq``.  ``Delete`` hides the put of its
    column at the same ``ts``; ``DeleteColumn`` hides its column's puts at
    ``ts <=`` its own; ``DeleteFamily`` hides all puts of its row and family at
    ``ts <=`` its own.  ``seq`` plays no part in hiding.

    ``put_filter`` is a condition on ``ts`` that restricts the puts before the
    shuffle (a time window, for instance).  It never limits column and family
    markers, since these hide puts inside a window from outside it.

    Puts are hash-partitioned once on ``(row_key, family, salt)``, together
    with the ``Delete`` markers, which share their coordinates, and the newest
    ``DeleteColumn`` of each column, which is met before the puts it hides
    when a column is read from its newest version on.  The salt is
    0 except in hot groups (see :func:`hot_groups`), which it splits into
    buckets of about ``bucket_cells`` cells, so one very large row or column
    is spread over many tasks.  The per-column and per-family maxima are
    copied to the buckets that hold their cells, so the join with the family
    markers has the keys of that one partitioning and moves no put again.
    """
    keys = ["row_key", "family", "_salt"]
    exact = cells.filter(F.col("cell_type").isin(PUT, DELETE))
    if put_filter is not None:
        exact = exact.filter(put_filter)
    hot = hot_groups(cells, bucket_cells)

    is_put = F.col("cell_type") == PUT
    exact = _with_buckets(exact, hot).select(
        "row_key", "family", "qualifier", "ts", "value", "seq", is_put.alias("_put"), _salt()
    )
    per_column = _column_buckets(_with_buckets(
        cells.filter(F.col("cell_type") == DELETE_COLUMN).groupBy(*COLUMN_KEY).agg(F.max("ts").alias("_column_ts")),
        hot,
    )).dropna(subset=COLUMN_KEY)
    per_family = _with_buckets(
        cells.filter(F.col("cell_type") == DELETE_FAMILY).groupBy("row_key", "family").agg(F.max("ts").alias("_family_ts")),
        hot,
    ).select("row_key", "family", "_family_ts", _every_bucket())
    put_seq = F.when(F.col("_put"), F.col("seq"))
    newest_first = Window.partitionBy(*keys, "qualifier").orderBy(F.col("ts").desc())
    puts = (
        exact.unionByName(per_column.withColumn("ts", F.col("_column_ts")), allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys, "qualifier", "ts")
        .agg(
            F.max_by("value", put_seq).alias("value"),
            F.max(put_seq).alias("seq"),
            F.bool_or("_put").alias("_any_put"),
            F.bool_or(~F.col("_put")).alias("by_delete"),
            F.max("_column_ts").alias("_column_ts"),
        )
        .withColumn("_column_ts", F.max("_column_ts").over(newest_first))
        .filter("_any_put")
    )
    flagged = puts.join(per_family, keys, "left")
    return flagged.select(
        *VISIBLE_COLUMNS,
        "seq",
        "by_delete",
        F.coalesce(F.col("ts") <= F.col("_column_ts"), F.lit(False)).alias("by_column"),
        F.coalesce(F.col("ts") <= F.col("_family_ts"), F.lit(False)).alias("by_family"),
    )


def live_puts(
    cells: DataFrame,
    put_filter: Column | None = None,
    bucket_cells: int = BUCKET_CELLS,
    keep_seq: bool = False,
) -> DataFrame:
    """Apply delete markers: the puts no marker hides, every version kept.

    See :func:`hidden_flags` for the rules and the plan.
    """
    flagged = hidden_flags(cells, put_filter=put_filter, bucket_cells=bucket_cells)
    live = flagged.filter(~(F.col("by_delete") | F.col("by_column") | F.col("by_family")))
    cols = [*VISIBLE_COLUMNS, "seq"] if keep_seq else VISIBLE_COLUMNS
    return live.select(*cols)


def newest_versions(cells: DataFrame, n: int | None, partition: list[str] | None = None) -> DataFrame:
    """Keep the ``n`` cells with the largest ``ts`` per column; ``None`` keeps all.

    Spark plans the ``row_number() <= n`` filter as a group limit that runs
    before and after the shuffle.
    """
    if n is None:
        return cells
    if n < 1:
        raise ValueError(f"versions must be at least 1, got {n}")
    w = Window.partitionBy(*(partition or COLUMN_KEY)).orderBy(F.col("ts").desc())
    return cells.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def newest_puts(cells: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` newest puts of each column with their ``seq``, markers ignored; equal coordinates count once.

    Equal coordinates share a dense rank, so the limit already runs before the
    only shuffle and repeats are resolved after it, on the same partitioning.
    """
    puts = cells.filter(F.col("cell_type") == PUT)
    if n is None:
        puts = by_version(puts)
    elif n < 1:
        raise ValueError(f"versions must be at least 1, got {n}")
    else:
        w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc())
        puts = puts.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= n)
    return puts.groupBy(*COLUMN_KEY, "ts").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def latest_versions(cells: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` newest puts of each column, markers ignored; equal coordinates count once."""
    return newest_puts(cells, n).select(*VISIBLE_COLUMNS)


def apply_deletes(cells: DataFrame) -> DataFrame:
    """Drop delete markers and every put they hide, keeping all live versions."""
    return live_puts(cells)


def scan_raw(cells: DataFrame, versions: int | None = 1) -> DataFrame:
    """A raw scan: markers and hidden puts are returned too.

    Equal coordinates count once (highest ``seq``).  Every marker is kept and
    does not count as a version; puts are limited to the ``versions`` newest
    of each column, hidden or not.
    """
    return _raw_cells(cells, versions).select(*TYPED_COLUMNS)


def _raw_cells(cells: DataFrame, versions: int | None) -> DataFrame:
    markers = dedup_coordinates(cells.filter(F.col("cell_type") != PUT))
    return newest_puts(cells, versions).withColumn("cell_type", F.lit(PUT)).unionByName(markers)


def default_scan(cells: DataFrame, put_filter: Column | None = None, versions: int | None = 1) -> DataFrame:
    """The default table scan: the ``versions`` newest live puts of every column."""
    return newest_versions(live_puts(cells, put_filter=put_filter), versions)


def scan_table(cells: DataFrame, start_row=None, stop_row=None, families=None, start_time=None, end_time=None,
               versions: int | None = 1, all_cells: bool = False) -> DataFrame:
    """Read a table as a store would, in the store's order of evaluation.

    Key range and families first; then, unless ``all_cells``, delete markers
    (markers at any ``ts`` count); then the time window; then the version
    limit (markers are kept and do not count when ``all_cells``).  Returns the
    typed columns ``row_key, family, qualifier, ts, cell_type, value, seq``.
    """
    scoped = select_families(filter_row_range(cells, start_row, stop_row), families)
    window = time_condition(start_time, end_time)
    if all_cells:
        return _raw_cells(scoped.filter(window), versions).select(*TYPED_COLUMNS, "seq")
    return scan_live(live_puts(scoped, put_filter=window, keep_seq=True), versions=versions)


def scan_live(live: DataFrame, start_row=None, stop_row=None, families=None, start_time=None, end_time=None,
              versions: int | None = 1) -> DataFrame:
    """What :func:`scan_table` returns, from live puts with their ``seq``, whose deletes are resolved already."""
    scoped = filter_time_range(select_families(filter_row_range(live, start_row, stop_row), families), start_time, end_time)
    return newest_versions(scoped, versions).select(
        "row_key", "family", "qualifier", "ts", F.lit(PUT).alias("cell_type"), "value", "seq"
    )


def scan_salted(cells: DataFrame, n: int, start: str | bytes | None = None, stop: str | bytes | None = None) -> DataFrame:
    """The default scan of a range of original keys, from a table whose keys carry an ``n``-byte salt of their own.

    Returns the visible columns with the original ``row_key``, and ``stored_key``, the key in the table.
    """
    found = default_scan(cells.filter(salted_key_range(F.col("row_key"), start, stop, n)))
    return found.withColumnRenamed("row_key", "stored_key").select(
        strip_prefix(F.col("stored_key"), n).alias("row_key"), "stored_key", *VISIBLE_COLUMNS[1:]
    )
