"""Readers for input tables, each stored as a Parquet file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import TableSchema


def input_path(data_dir: str, schema: TableSchema) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{schema.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schema.ddl).parquet(input_path(data_dir, schema))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{schema.name}}}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for CPU-heavy work if it uses at most half of them."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
