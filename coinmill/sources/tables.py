"""Reading and declaring the stored tables.

Tables live as Parquet below a data folder, one ``<name>.parquet`` each.  Reads
always pass the declared schema, so Spark neither infers nor merges schemas and
only the projected columns are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinmill.schemas import ASSET_DIM, FACT_MARKET, LANDED_BRONZE, OVERVIEW, STATISTICS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds one table: a folder, and a file name to keep to.

    A table written by Spark is a folder of part files and is streamed from there.  A
    table that is a single file is picked by its name from the data folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, f"{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty instance of a declared table."""
    return spark.createDataFrame([], TABLES[name])


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Declare the five pipeline tables as empty, typed external Parquet tables
    below ``root`` in the session catalog; returns their names.

    Bronze is partitioned by landing date, as the landing job writes it.
    """
    bronze = T.StructType(LANDED_BRONZE.fields + [
        T.StructField("landing_id", T.LongType()), T.StructField("ingestion_date", T.DateType())])
    declared = {
        "bronze": (bronze, ["ingestion_date"]),
        "dim_asset": (ASSET_DIM, []),
        "fact_market": (FACT_MARKET, []),
        "market_overview": (OVERVIEW, []),
        "market_statistics": (STATISTICS, []),
    }
    names = []
    for name, (schema, partitions) in declared.items():
        full = f"{database}.{name}" if database else name
        path = f"{root.rstrip('/')}/{name}"
        writer = spark.createDataFrame([], schema).write.mode("ignore").format("parquet")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.option("path", path).saveAsTable(full)
        names.append(full)
    return names
