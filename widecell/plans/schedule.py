"""When each work unit of a copy request runs, so that no source server serves too many at once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from widecell.functions.tasks import assign_lanes
from widecell.plans.units import copy_request_work_units as work_units

SCHEDULE_SCHEMA = "spec_id long, unit int, server string, cells_copied long, lane int, wave int, starts_after long"

SCHEDULE_COLUMNS = ["spec_id", "unit", "server", "cells_copied"]


def schedule_units(units: DataFrame, lanes: int = 2) -> DataFrame:
    """Deal the units of every request and server to ``lanes``, the largest first, each to the least loaded lane.

    ``units`` has ``spec_id``, ``unit``, ``server`` and ``cells_copied``; requests run one after another, so each is
    planned by itself.  ``wave`` counts the units before one in its lane, and ``starts_after`` adds up their cells.
    The longest lane is at most 4/3 - 1/(3 * lanes) times as long as need be.  Units without a server share one.
    """

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        return assign_lanes(group, lanes)

    return units.select(*SCHEDULE_COLUMNS).groupBy("spec_id", "server").applyInPandas(plan, SCHEDULE_SCHEMA)


def schedule_copy_units(spark: SparkSession, tables: str) -> DataFrame:
    """The schedule of every valid copy request with two units per source server at a time."""
    return schedule_units(work_units(spark, tables))
