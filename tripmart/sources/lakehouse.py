"""Layer namespaces and declared tables in the session catalog.

Tables are Parquet, declared with DDL so that every table and column keeps its
description, and written with ``insertInto`` so that a rewrite never drops the
declaration (``saveAsTable`` in overwrite mode would recreate the table and
lose the comments). Layers live under one root folder, which on a cluster is
shared storage.

A table whose spec names ``month_of`` is stored as ``<table>_by_month``,
partitioned by pickup month, and published under its declared name as a view
with exactly the declared, documented columns. Loads and refreshes then
replace only the months they touch instead of rewriting the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import MONTH_COLUMN, MONTH_COLUMN_COMMENT, TableSpec
from tripmart.session import shared_folder

LAYER_COMMENTS = {
    "core": "Typed trip records as loaded, kept for audit.",
    "silver": "Cleansed trips of every fleet under common names.",
    "gold": "Aggregated marts ready for dashboards.",
}
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """Namespaces ``<prefix>core``, ``<prefix>silver`` and ``<prefix>gold`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, spec: TableSpec) -> str:
        """The declared name users query."""
        return f"{self.database(spec.layer)}.{spec.table}"

    def stored_name(self, spec: TableSpec) -> str:
        """The table holding the files (the declared name itself unless stored by month)."""
        return f"{self.database(spec.layer)}.{spec.stored_table}"

    def create_layer(self, layer: str) -> str:
        db = self.database(layer)
        comment = LAYER_COMMENTS.get(layer, f"{layer} layer")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{db}` COMMENT {_quote(comment)} "
            f"LOCATION {_quote(f'{self.root}/{db}.db')}"
        )
        return db

    def declare(self, spec: TableSpec, location: str | None = None) -> str:
        """Create the table (and its view) with their descriptions if they do not exist yet."""
        self.create_layer(spec.layer)
        columns = [f"`{c.name}` {c.type} COMMENT {_quote(c.comment)}" for c in spec.columns]
        if spec.month_of:
            columns.append(f"`{MONTH_COLUMN}` DATE COMMENT {_quote(MONTH_COLUMN_COMMENT)}")
        ddl = f"CREATE TABLE IF NOT EXISTS {self.stored_name(spec)} (\n  " + ",\n  ".join(columns) + "\n) USING parquet"
        if spec.stored_partitions:
            ddl += f" PARTITIONED BY ({', '.join(spec.stored_partitions)})"
        if location is None and spec.external:
            location = f"{self.root}/{spec.layer}/{spec.table}"
        if location:
            ddl += f" LOCATION {_quote(location)}"
        ddl += f" COMMENT {_quote(spec.comment)}"
        self.spark.sql(ddl)
        if spec.month_of:
            described = ", ".join(f"`{c.name}` COMMENT {_quote(c.comment)}" for c in spec.columns)
            selected = ", ".join(f"`{c}`" for c in spec.column_names)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name(spec)} ({described}) COMMENT {_quote(spec.comment)} "
                f"AS SELECT {selected} FROM {self.stored_name(spec)}"
            )
        return self.name(spec)

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self.name(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's current rows; the file listing is refreshed, since streams write
        through cloned sessions whose writes this session's cache does not see."""
        self.spark.catalog.refreshTable(self.stored_name(spec))
        return self.spark.table(self.name(spec))

    def read_months(self, spec: TableSpec, months: list[dt.date]) -> DataFrame:
        """Rows of the given pickup months only, read through partition pruning."""
        self.spark.catalog.refreshTable(self.stored_name(spec))
        stored = self.spark.table(self.stored_name(spec))
        return stored.where(F.col(MONTH_COLUMN).isin(list(months))).select(*spec.column_names)

    def _stored_frame(self, spec: TableSpec, df: DataFrame, columns: list[str]) -> DataFrame:
        out = df
        if spec.month_of:
            out = out.withColumn(MONTH_COLUMN, F.trunc(F.col(spec.month_of), "month"))
        out = out.select(*columns)
        if spec.sort_by:
            # A sort within each task (no shuffle), partition columns first as the writer wants.
            keys = [c for c in spec.stored_partitions if c in columns]
            out = out.sortWithinPartitions(*keys, *spec.sort_by)
        return out

    def _aligned(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        # insertInto matches by position; select by name in the table's stored order.
        return self._stored_frame(spec, df, df.sparkSession.table(self.stored_name(spec)).columns)

    def _with_mode(self, df: DataFrame, mode: str, write) -> None:
        # Inserts take the partition overwrite mode from the session, so it is set
        # on the frame's own session for this write and restored afterwards.
        session = df.sparkSession
        before = session.conf.get(OVERWRITE_MODE)
        session.conf.set(OVERWRITE_MODE, mode)
        try:
            write()
        finally:
            session.conf.set(OVERWRITE_MODE, before)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the whole table; declaration and comments stay."""
        self.declare(spec)
        aligned = self._aligned(spec, df)
        self._with_mode(df, "static", lambda: aligned.write.insertInto(self.stored_name(spec), overwrite=True))

    def replace_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite)."""
        self.declare(spec)
        aligned = self._aligned(spec, df)
        self._with_mode(df, "dynamic", lambda: aligned.write.insertInto(self.stored_name(spec), overwrite=True))

    def replace_months(self, spec: TableSpec, df: DataFrame, months: list[dt.date],
                       fixed: dict[str, str] | None = None) -> None:
        """Make the given pickup months (within the partition ``fixed``) hold exactly ``df``'s rows.

        Months with rows are replaced by dynamic overwrite; the months ``df``
        has no rows for are dropped, so nothing stale stays behind. The months
        written are observed during the write itself, so ``df`` runs once.
        """
        if not spec.month_of:
            raise ValueError(f"{spec.table} is not stored by month")
        self.declare(spec)
        seen = Observation(f"months_{uuid.uuid4().hex[:8]}")
        observed = df.observe(seen, F.collect_set(F.trunc(F.col(spec.month_of), "month")).alias("months"))
        self.replace_partitions(spec, observed)
        written = set(seen.get.get("months") or [])
        for month in sorted(set(months) - written):
            keys = {**(fixed or {}), MONTH_COLUMN: month.isoformat()}
            part = ", ".join(f"`{k}` = {_quote(v)}" for k, v in keys.items())
            self.spark.sql(f"ALTER TABLE {self.stored_name(spec)} DROP IF EXISTS PARTITION ({part})")

    def overwrite_partition(self, spec: TableSpec, df: DataFrame, values: dict[str, str]) -> None:
        """Replace everything under the static partition ``values``, clearing it even when ``df`` is empty.

        Partition columns not in ``values`` are filled from ``df``.
        """
        self.declare(spec)
        name = self.stored_name(spec)
        # The frame's own session: inside foreachBatch it is a clone of this one.
        session = df.sparkSession
        view = f"_tripmart_{uuid.uuid4().hex[:12]}"
        stored = [c for c in session.table(name).columns if c not in values]
        self._stored_frame(spec, df, stored).createOrReplaceTempView(view)
        # Static values for the given columns; any other partition column is dynamic.
        part = ", ".join(
            f"`{k}` = {_quote(values[k])}" if k in values else f"`{k}`" for k in spec.stored_partitions
        )
        cols = ", ".join(f"`{c}`" for c in stored)
        try:
            self._with_mode(
                df, "static",
                lambda: session.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part}) SELECT {cols} FROM {view}"),
            )
        finally:
            session.catalog.dropTempView(view)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Add rows, matching columns by name."""
        self.declare(spec)
        self._aligned(spec, df).write.insertInto(self.stored_name(spec))

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the shared checkpoint folder, cutting its lineage.

        Needed before rewriting a table from a plan that reads that same table.
        """
        shared_folder(df.sparkSession)
        return df.checkpoint(eager=True)


def months_between(start: dt.datetime | dt.date, end: dt.datetime | dt.date) -> list[dt.date]:
    """First days of every calendar month from ``start``'s to ``end``'s, both included."""
    month = dt.date(start.year, start.month, 1)
    out = []
    while month <= dt.date(end.year, end.month, 1):
        out.append(month)
        month = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return out
