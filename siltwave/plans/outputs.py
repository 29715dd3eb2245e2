"""Table outputs of the cleaning: hourly means, live state and the quarantine of rejected readings.

Each writer writes a new Parquet table at `target`, which must not exist yet,
and returns the table as written, read back with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltwave.config import Settings
from siltwave.operators.readings import rejected_readings
from siltwave.plans import cleaning
from siltwave.sources.tables import SourceTables


def write_table(df: DataFrame, target: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write df as a new Parquet table, rows sorted within files for tight statistics, and read it back."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_hourly_table(tables: SourceTables, target: str, settings: Settings = Settings()) -> DataFrame:
    return write_table(cleaning.hourly_means(tables, settings), target, ["deviceid", "hourly_interval"])


def write_live_table(tables: SourceTables, target: str, settings: Settings = Settings()) -> DataFrame:
    return write_table(cleaning.live_state(tables, settings), target, ["deviceid"])


def write_quarantine(tables: SourceTables, target: str) -> DataFrame:
    return write_table(rejected_readings(tables), target, ["dataid"])
