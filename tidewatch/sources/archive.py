"""Reading the monitoring archive: one Parquet dataset per table in a folder.

Every read declares its schema and projects the declared columns, so Spark
prunes the Parquet scan to the columns a query uses and pushes its filters
into the reader. Nothing is inferred from the files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewatch.schemas import ENVELOPE, LAYOUTS, TABLES

BUS_MESSAGES = "bus_messages"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in an archive folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_bus_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived bus message envelopes."""
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, BUS_MESSAGES))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the four stored tables from an archive folder, declared columns only."""
    layout = LAYOUTS[name]
    # File sources do not enforce NOT NULL, so files are read as nullable.
    return spark.read.schema(layout.read_schema).parquet(table_path(tables_dir, name)).select(*layout.columns)


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Paths of those of the four stored tables that an archive folder holds, by name; no row is read."""
    found = {}
    for layout in TABLES:
        path = table_path(tables_dir, layout.name)
        try:
            spark.read.schema(layout.read_schema).parquet(path)
            found[layout.name] = path
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found
