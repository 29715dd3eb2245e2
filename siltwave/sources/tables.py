"""The four source relations, read with declared schemas from files or a database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas; the sources are never type-inferred.
SCHEMAS: dict[str, str] = {
    "devices": "deviceid BIGINT, devicename STRING",
    "sensors": "sensorid BIGINT, sensordescription STRING",
    "devicedata": "dataid BIGINT, deviceid BIGINT, devicetimestamp TIMESTAMP_NTZ, receivedat TIMESTAMP_NTZ",
    "sensordata": "readingid BIGINT, dataid BIGINT, sensorid BIGINT, value DOUBLE",
    "published": "path STRING, body STRING, updatedat TIMESTAMP_NTZ",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One relation stored as '<folder>/<name>.parquet', with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The normalised source relations a run reads."""

    devices: DataFrame
    sensors: DataFrame
    devicedata: DataFrame
    sensordata: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "SourceTables":
        return cls(*(read_parquet_table(spark, folder, n) for n in ("devices", "sensors", "devicedata", "sensordata")))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict | None = None,
                  num_partitions: int = 8, tables: dict[str, str] | None = None) -> "SourceTables":
        """Read each relation from a database; the two fact tables in parallel key ranges."""
        tables = tables or {}
        keys = {"devicedata": "dataid", "sensordata": "readingid", "devices": None, "sensors": None}
        frames = []
        for name in ("devices", "sensors", "devicedata", "sensordata"):
            key = keys[name]
            frames.append(jdbc_scan(spark, url, tables.get(name, name), name, partition_column=key,
                                    num_partitions=num_partitions if key else 1, properties=properties))
        return cls(*frames)

    def with_sensordata(self, sensordata: DataFrame) -> "SourceTables":
        return SourceTables(self.devices, self.sensors, self.devicedata, sensordata)

    def with_devicedata(self, devicedata: DataFrame) -> "SourceTables":
        return SourceTables(self.devices, self.sensors, devicedata, self.sensordata)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def jdbc_options(url: str, table: str, schema_name: str, partition_column: str | None = None,
                 lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
                 properties: dict | None = None) -> dict[str, str]:
    """Reader options for a declared-schema, range-partitioned JDBC scan.

    Spark splits [lower, upper] into num_partitions strides of the partition
    column; the first stride is open below and the last open above, so the
    ranges cover every row exactly once whatever the bounds.
    """
    opts = {k: str(v) for k, v in (properties or {}).items()}
    opts.update({
        "url": url,
        "dbtable": table,
        "customSchema": SCHEMAS[schema_name],
        "preferTimestampNTZ": "true",
        "fetchsize": opts.get("fetchsize", "10000"),
    })
    if partition_column and num_partitions > 1 and lower is not None and upper is not None and upper > lower:
        opts.update({
            "partitionColumn": partition_column,
            "lowerBound": str(int(lower)),
            "upperBound": str(int(upper)),
            "numPartitions": str(int(num_partitions)),
        })
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, schema_name: str, partition_column: str | None = None,
              num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """A relation read from a database in parallel ranges of a numeric key, with its declared schema."""
    if partition_column and num_partitions > 1 and (lower is None or upper is None):
        lower, upper = jdbc_bounds(spark, url, table, partition_column, properties)
    opts = jdbc_options(url, table, schema_name, partition_column, lower, upper, num_partitions, properties)
    df = spark.read.format("jdbc").options(**opts).load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(schema_name).fields])


def range_partitioned_copy(df: DataFrame, key: str, target: str) -> None:
    """Write a table copy whose files each hold one contiguous range of the key.

    Spark sizes the ranges by the data, up to the session's number of shuffle
    partitions.  Later scans filtered on the key skip whole files and row groups.
    """
    df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(target)
