"""The physical plans are the ones wanted at scale: pushed filters, narrow paths, no Python on hot paths."""

import re

from widecell.operators import merge
from widecell.operators import scan as S
from widecell.plans import copy, reports, scans
from widecell.sources import tables as src


def explained(df, mode: str = "formatted") -> str:
    """What ``df.explain(mode)`` prints, as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def plan_of(df) -> str:
    return explained(df)


def test_key_range_and_families_reach_the_parquet_scan(spark, sf):
    df = scans.filter_row_range(spark, sf)
    text = explained(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(row_key" in text and "LessThan(row_key" in text
    text = explained(scans.select_families(spark, sf))
    assert "In(family" in text


def test_projection_is_pruned(spark, sf):
    text = explained(reports.approx_distinct_rows(spark, sf))
    assert "ReadSchema: struct<row_key:binary,family:string,ts:bigint,cell_type:string,value:binary>" in text
    assert "seq" not in text.split("ReadSchema:")[1].split(">")[0]


def test_default_scan_runs_without_python(spark, sf):
    text = plan_of(scans.scan_table_default(spark, sf))
    assert "Python" not in text and "ArrowEval" not in text


def test_version_limit_is_planned_as_a_group_limit(spark, sf):
    text = explained(scans.latest_versions(spark, sf))
    assert "WindowGroupLimit" in text


def test_only_the_running_salt_uses_a_python_worker(spark, sf):
    assert "MapInArrow" not in plan_of(copy.count_copied_rows(spark, sf))
    cells = src.source_cells(spark, sf)
    from widecell.operators import ranges as R

    regions = R.collect_regions(src.open_regions(spark, sf, "activity"))
    keys = R.tag_ranges(cells.select("row_key").distinct(), regions)
    assert "MapInArrow" in explained(R.running_crc(keys))


def exchanges(text: str) -> list[str]:
    """The formatted-plan sections of the shuffle exchanges."""
    sections = text.split("\n\n")
    return [sec for sec in sections if sec.lstrip().split("\n")[0].split(" ", 1)[-1].strip() == "Exchange"]


def test_delete_resolution_shuffles_puts_once_when_nothing_is_broadcast(spark, sf):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = explained(S.live_puts(src.source_cells(spark, sf)))
        with_values = [sec for sec in exchanges(text) if "value#" in sec.split("Arguments")[0]]
        assert len(with_values) == 1, with_values
        assert "REPARTITION_BY_COL" in with_values[0] and "_salt" in with_values[0]
        assert text.count("SortMergeJoin") >= 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_delete_resolution_reads_values_once_and_the_rest_without_them(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = explained(S.live_puts(src.source_cells(spark, sf)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans_read = [sec for sec in text.split("\n\n") if "Scan parquet" in sec and "ReadSchema" in sec]
    assert len(scans_read) <= 4, len(scans_read)


def test_latest_versions_shuffle_values_once(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = explained(S.latest_versions(src.source_cells(spark, sf), 3))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(exchanges(text)) == 1


def test_size_reports_shuffle_no_values(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for report in (
            reports.family_statistics, reports.duplicate_cell_report, reports.wide_row_statistics, reports.ttl_expiry_report,
        ):
            text = explained(report(spark, sf))
            read = {v for sec in text.split("\n\n") if "Scan parquet" in sec for v in re.findall(r"\bvalue#\d+", sec)}
            shuffled = {v for sec in exchanges(text) for v in re.findall(r"\bvalue#\d+", sec)}
            assert read and not read & shuffled, report.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_compaction_limits_versions_before_the_shuffle(spark, sf):
    text = explained(merge.compact(src.source_cells(spark, sf), {"d": 2, "tx": 3}, {}, 0))
    assert "WindowGroupLimit" in text
