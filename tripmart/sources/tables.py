"""Access to the trip tables of one data folder and to raw CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.fleets import Fleet, fleet as as_fleet
from tripmart.session import use_wall_clock
from tripmart.sources.csv_records import csv_records


class TripTables:
    """The Parquet tables of one folder: ``trip_pages``, ``<fleet>_core`` and ``<fleet>_export``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_wall_clock(spark)
        self.folder = folder.rstrip("/")

    def frame(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def pages(self) -> DataFrame:
        return self.frame("trip_pages")

    def core(self, fleet: Fleet | str) -> DataFrame:
        return self.frame(f"{as_fleet(fleet).name}_core")

    def export(self, fleet: Fleet | str) -> DataFrame:
        return self.frame(f"{as_fleet(fleet).name}_export")


def read_csv_export(spark: SparkSession, path: str, fleet: Fleet | str, line_breaks: bool = True) -> DataFrame:
    """Read a yearly CSV export with its header, every column as text; empty fields are null.

    path is a file or a folder of files that each have a header. Columns are found
    by name, so files may order them differently. Lines end in a line feed, with or
    without a carriage return. Quoted fields may hold line breaks; ``line_breaks=False``,
    for exports that have none in their fields, saves a pass over the files. Several
    tasks share a large file either way.
    """
    options = dict(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    reader = spark.read.options(header=True, **options)
    files: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        files.setdefault(tuple(reader.csv(file).columns), []).append(file)
    columns = as_fleet(fleet).export_columns
    parts = []
    for header, same in files.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        if line_breaks:
            fields = F.from_csv("record", _ddl(schema), {k: str(v) for k, v in options.items()} | {"multiLine": "true", "lineSep": "\n"})
            rows = csv_records(spark, same).select(fields.alias("fields")).select("fields.*")
        else:
            rows = reader.schema(schema).csv(same)
        parts.append(rows.select(*(F.nullif(F.col(name), F.lit("")).alias(name) for name in columns)))
    return reduce(DataFrame.unionByName, parts)


def _ddl(schema: T.StructType) -> str:
    return ", ".join("`" + field.name.replace("`", "``") + "` string" for field in schema)
