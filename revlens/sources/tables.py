"""Read the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revlens import schemas

#: Columns that some dumps lack; they are then missing from the table, too, instead of null.
OPTIONAL_COLUMNS = {"reviews_raw": "verified_purchase", "reviews_legacy": "verified"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` read with its declared schema when one exists."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name not in schemas.ALL:
        return spark.read.parquet(path)
    table = spark.read.schema(schemas.ALL[name]).parquet(path)
    if name in OPTIONAL_COLUMNS and OPTIONAL_COLUMNS[name] not in spark.read.parquet(path).columns:
        return table.drop(OPTIONAL_COLUMNS[name])
    return table


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that a job may not have written yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
