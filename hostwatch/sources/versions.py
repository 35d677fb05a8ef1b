"""Data that is replaced as a whole, again and again, without ever deleting or rewriting a file.

Each version is written to a folder of its own and then announced by a marker folder whose name carries its number. A
run that stops in between leaves a folder that no marker names, and readers go on with the version before. The newest
version is found by listing the markers, without reading any of them. Folders of old versions may be removed at any time,
together with their markers.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def new_folder(root: str) -> str:
    """A fresh folder for a version's data."""
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def announce(spark: SparkSession, folder: str, number: int) -> None:
    """Make a folder from :func:`new_folder`, now complete, the version with this number.

    Two versions may share a number only if they are equal, as those of a repeated batch are.
    """
    root, _, name = folder.rpartition("/data/")
    spark.createDataFrame([(number,)], "version long").coalesce(1).write.parquet(f"{root}/complete/{number}-{name}")


def newest(spark: SparkSession, root: str, below: int | None = None) -> tuple[str | None, int]:
    """The folder and number of the newest version (with a number under below, if given), or (None, -1)."""
    root = root.rstrip("/")
    try:
        markers = spark.read.schema("version long").option("recursiveFileLookup", True).parquet(f"{root}/complete").inputFiles()
    except AnalysisException:
        return None, -1
    found = {(int(m[1]), m[2]) for m in (re.search(r"/complete/(\d+)-(\w+)/", file) for file in markers) if m}
    number, name = max((v for v in found if below is None or v[0] < below), default=(-1, None))
    return name and f"{root}/data/{name}", number


def read_version(spark: SparkSession, root: str, schema: StructType | str, below: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest version as a DataFrame and its number, or (None, -1)."""
    folder, number = newest(spark, root, below)
    return spark.read.schema(schema).parquet(folder) if folder else None, number


def write_version(df: DataFrame, root: str, number: int) -> DataFrame:
    """Write a version and return it as it was stored."""
    folder = new_folder(root)
    df.write.parquet(folder)
    announce(df.sparkSession, folder, number)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
