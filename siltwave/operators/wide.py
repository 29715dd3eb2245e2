"""Pivot of long readings to wide rows, and back to cells.

A wide row is one (deviceid, shifted devicetimestamp) with one generated
column per sensor description.  The descriptions come from the sensors
catalogue, a small dimension whose distinct texts are collected once, as
Spark's own pivot does with its values.
Columns are generated as `_v0, _v1, ...` so descriptions with dots, case
variants or odd characters never have to be column names.  Which
descriptions really have usable readings is decided lazily, by a semi-join
when wide rows are turned back into cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.config import Settings
from siltwave.functions.timefmt import time_bucket

KEYS = ["devicename", "deviceid", "devicetimestamp", "hourly_interval"]
CHUNK = "_chunk"


def catalogue_descriptions(sensors: DataFrame) -> tuple[str, ...]:
    """Distinct non-null sensor descriptions of the catalogue, in code-point order."""
    rows = sensors.where(F.col("sensordescription").isNotNull()).select("sensordescription").distinct().collect()
    return tuple(sorted(r[0] for r in rows))


def pivot_first(usable: DataFrame, keys=KEYS) -> DataFrame:
    """One cell per (deviceid, shifted time, description) keeping the smallest readingid's value; keys are the other columns it has."""
    return (usable.groupBy(*keys, "sensordescription")
                  .agg(F.min_by("value", "readingid").alias("value")))


def pivot_by_hour(usable: DataFrame) -> DataFrame:
    """The cells of ``pivot_first``, dealt by device, sensor and hour, so that steps within these need no further shuffle."""
    return pivot_first(usable.repartition("deviceid", "sensordescription", "hourly_interval"))


def sensor_columns(usable: DataFrame, rules) -> DataFrame:
    """Descriptions with usable readings, whether a range rule covers them, and their reading count."""
    ruled = [name for name, _, _ in rules]
    return (usable.groupBy("sensordescription").agg(F.count(F.lit(1)).alias("readings"))
                  .select("sensordescription", F.col("sensordescription").isin(ruled).alias("ruled"), "readings"))


@dataclass(frozen=True)
class SensorFrame:
    """Wide rows plus what is needed to read them.

    df: KEYS, the chunk column and one column per sensor and stage.
    names: description of sensor column i.
    present: one-column DataFrame of descriptions with usable readings
        (at most len(names) rows).
    chunk: column holding the contiguous time slice of each row.
    """

    df: DataFrame
    names: tuple[str, ...]
    present: DataFrame
    chunk: str
    settings: Settings

    def col(self, i: int, stage: str = "v") -> str:
        return f"_{stage}{i}"

    def ruled(self) -> list[tuple[int, float, float]]:
        out = []
        for i, n in enumerate(self.names):
            rule = self.settings.rule_for(n)
            if rule is not None:
                out.append((i, rule[0], rule[1]))
        return out

    def with_df(self, df: DataFrame) -> "SensorFrame":
        return SensorFrame(df, self.names, self.present, self.chunk, self.settings)

    def cells(self, stage: str = "v", keys=KEYS, indices=None, value: str = "value") -> DataFrame:
        """One row per wide row and present sensor column: keys, sensordescription, value."""
        idx = range(len(self.names)) if indices is None else indices
        entries = [F.struct(F.lit(self.names[i]).alias("sensordescription"),
                            F.col(self.col(i, stage)).cast("double").alias(value)) for i in idx]
        if not entries:
            return self.df.select(*keys, F.lit("").alias("sensordescription"), F.lit(0.0).alias(value)).where(F.lit(False))
        exploded = self.df.select(*keys, F.inline(F.array(*entries)))
        return restrict_to_present(exploded, self.present)


def restrict_to_present(df: DataFrame, present: DataFrame) -> DataFrame:
    """Keep cells of descriptions that have usable readings.

    present has at most a row per catalogue description, which the driver
    already holds, so broadcasting it is safe.
    """
    return df.join(F.broadcast(present), "sensordescription", "left_semi")


def to_wide(usable: DataFrame, names: tuple[str, ...], settings: Settings,
            columns_from: DataFrame | None = None) -> SensorFrame:
    """Pivot usable long readings to wide rows, partitioned by (deviceid, chunk).

    A cell keeps the value of its smallest readingid; messages with the same
    device and time merge, and sensor ids sharing a description share a cell.
    The single hash exchange on (deviceid, chunk) is reused by the fills and
    by the hourly rollup.  columns_from, when given, is a larger set of usable
    readings that decides which sensor columns exist (a recomputation of some
    devices keeps the columns of all of them).
    """
    chunk = "hourly_interval" if settings.chunk is None else CHUNK
    df = usable
    if chunk == CHUNK:
        df = df.withColumn(CHUNK, time_bucket("devicetimestamp", settings.chunk))
    df = df.repartition("deviceid", chunk)
    desc = F.col("sensordescription")
    aggs = [F.min_by("value", F.when(desc == F.lit(n), F.col("readingid"))).alias(f"_v{i}")
            for i, n in enumerate(names)]
    group = KEYS if chunk == "hourly_interval" else KEYS + [CHUNK]
    wide = df.groupBy(*group).agg(*aggs) if aggs else df.select(*group).distinct()
    if columns_from is not None:
        present = columns_from.select("sensordescription").distinct()
    else:
        present = present_descriptions(wide, names)
    return SensorFrame(wide, names, present, chunk, settings)


def present_descriptions(wide: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Descriptions whose column holds at least one value, from one global aggregate of the wide rows.

    Every task reduces its rows to one flag per column before the final
    aggregate, and the result has at most len(names) rows.
    """
    if not names:
        return wide.select(F.lit("").alias("sensordescription")).where(F.lit(False))
    flags = wide.agg(*[F.max(F.col(f"_v{i}").isNotNull()).alias(f"_h{i}") for i in range(len(names))])
    entries = [F.struct(F.lit(n).alias("sensordescription"), F.col(f"_h{i}").alias("_has"))
               for i, n in enumerate(names)]
    return flags.select(F.inline(F.array(*entries))).where("_has").select("sensordescription")


def wide_readings(tables, settings: Settings = Settings(), since=None, usable: DataFrame | None = None,
                  columns_from: DataFrame | None = None) -> SensorFrame:
    """Wide rows of the usable readings of the selected devices."""
    from siltwave.operators.readings import usable_readings

    names = catalogue_descriptions(tables.sensors)
    if usable is None:
        usable = usable_readings(tables, settings, since)
    return to_wide(usable, names, settings, columns_from)
