"""Reading and writing the tables the jobs work on.

Every table is a Parquet file or folder named ``<name>.parquet`` under a data folder. Streams read
the same files with a declared schema, so a job runs unchanged on a folder that keeps receiving
new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("subscription", T.StringType()),
    T.StructField("payload", T.StringType()),
])

NOTICE_SCHEMA = T.StructType([
    T.StructField("notice_id", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

USER_SUBSCRIPTION = "sub-user-events"
NAME_SUBSCRIPTION = "sub-name-events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, source: str, fmt: str = "parquet", view: str = "source",
               options: dict | None = None) -> DataFrame:
    """Read a whole table by catalog name or path and expose it as a temporary view.

    A name without a slash is looked up in the catalog; anything else is read as a path in the
    given format. The view lets user SQL refer to the input as ``source``.
    """
    if "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
    df.createOrReplaceTempView(view)
    return df


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files with a declared schema.

    The table may be one file or a folder of files; a single file is read through its parent
    folder with a name filter, which the file stream source needs.
    """
    import os

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, data_dir: str, name: str = "messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker deliveries as a stream: ``msg_id, publish_ts, received_ts, subscription, payload``."""
    return read_stream(spark, data_dir, name, MESSAGE_SCHEMA, max_files_per_trigger)


def append_table(df: DataFrame, destination: str, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Append rows to a table, creating it if absent. A name without a slash is a catalog table."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if "/" not in destination:
        writer.saveAsTable(destination)
    else:
        writer.save(destination)
