"""File sinks: Parquet tables, header CSV in the source layout, JSON records.

Writing a table and reading it back also cuts the lineage of a long plan, so
later stages restart from stored files rather than recomputing, and a lost
executor costs only the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from smogline.functions.time import MINUTE_FORMAT, format_time

# Header of the raw CSV in the source's layout, and the declared schema it is read back with.
CSV_HEADER = ("fecha_hora", "estacion", "contaminante", "valor")
CSV_TIME_FORMAT = MINUTE_FORMAT
# What the reader takes for NULL beside an empty field; quoted empty text then stays text.
NO_VALUE = "\x01"
CSV_SCHEMA = StructType([
    StructField("fecha_hora", TimestampNTZType()),
    StructField("estacion", StringType()),
    StructField("contaminante", StringType()),
    StructField("valor", DoubleType()),
])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table, replacing all earlier content of the folder."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and continue from the stored copy."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_readings_csv(readings: DataFrame, path: str, compression: str | None = None) -> None:
    """Long readings as header CSV: fecha_hora, estacion, contaminante, valor.

    Time is written as minute text; fields holding commas or quotes are quoted
    and escaped by the CSV writer. NaN is written as an empty field.
    """
    value = F.col("value")
    out = readings.select(
        format_time(F.col("ts"), CSV_TIME_FORMAT).alias("fecha_hora"),
        F.col("station").alias("estacion"),
        F.col("variable").alias("contaminante"),
        F.when(~F.isnan(value), value).alias("valor"),
    )
    # Text is written exactly: the CSV writer trims spaces unless told not to.
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV in the source layout with the declared schema."""
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("nullValue", NO_VALUE)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(
        F.col("fecha_hora").alias("ts"),
        F.col("estacion").alias("station"),
        F.col("contaminante").alias("variable"),
        F.col("valor").alias("value"),
    )


def export_json(df: DataFrame, path: str) -> None:
    """Records as UTF-8 JSON lines; accented text is written as is, not escaped."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
