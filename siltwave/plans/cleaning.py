"""The cleaning plan shared by the rollups, documents and audits.

Each function takes the source tables and settings and returns a lazy plan;
nothing runs until the caller acts on the result, except that documents
first computes its per-device-hour table (see there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.config import Settings
from siltwave.operators import fill, rollups
from siltwave.operators.documents import documents_of_hours, serialize_documents
from siltwave.operators.wide import SensorFrame, wide_readings
from siltwave.sources.tables import SourceTables


def repaired(tables: SourceTables, settings: Settings = Settings(), since=None,
             usable: DataFrame | None = None, columns_from: DataFrame | None = None) -> SensorFrame:
    """Wide rows after the backward fill (`_b*`) and range repair (`_r*`).

    usable replaces the readings to clean (for instance some devices only);
    columns_from then names the readings whose descriptions decide the columns.
    """
    return fill.apply_range_rules(wide_readings(tables, settings, since, usable, columns_from))


def hourly_means(tables: SourceTables, settings: Settings = Settings(), usable: DataFrame | None = None) -> DataFrame:
    return rollups.hourly_means(repaired(tables, settings, usable=usable))


def live_state(tables: SourceTables, settings: Settings = Settings(), usable: DataFrame | None = None,
               columns_from: DataFrame | None = None) -> DataFrame:
    return rollups.live_state(repaired(tables, settings, usable=usable, columns_from=columns_from))


def documents(tables: SourceTables, settings: Settings = Settings(), usable: DataFrame | None = None,
              columns_from: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """(path, body) of every hourly and live document the tables produce.

    only, when given, lists the (deviceid, hourly_interval) to publish; live
    documents are then taken from these hours.

    Both kinds come from one per-device-hour table of means and latest rows,
    computed once and cut from its lineage with a reliable checkpoint, so the
    readings are joined and cleaned once for both.
    """
    frame = repaired(tables, settings, usable=usable, columns_from=columns_from)
    nothing = frame.df.select(F.lit("").alias("path"), F.lit("").alias("body")).where(F.lit(False))
    if not frame.names:
        return nothing
    hours = rollups.hours_with_latest(frame)
    if only is not None:
        hours = hours.join(only, ["deviceid", "hourly_interval"], "left_semi")
    hours = hours.checkpoint(eager=True)
    if columns_from is None:
        shown = rollups.columns_with_readings(hours, frame)
    else:  # at most one row per catalogue description
        present = {row[0] for row in frame.present.collect()}
        shown = [i for i, name in enumerate(frame.names) if name in present]
    if not shown:
        return nothing
    hourly, live = documents_of_hours(hours, {i: frame.names[i] for i in shown})
    return serialize_documents(hourly, live, settings.root, settings.digits)
