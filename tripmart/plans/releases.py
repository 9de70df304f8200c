"""Silver and gold published together: readers see both tables of one release, never a mix.

Each release is written beside the earlier ones. What readers see is decided by one small
table, which publishing adds a row to; a write of one file either happened or didn't.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.fleets import YELLOW
from tripmart.functions import trip_date
from tripmart.plans.marts import vendor_activity
from tripmart.schemas import GOLD_VENDOR_DAY, RELEASED_TRIPS, RELEASED_VENDOR_DAYS, RELEASES, SILVER_TRIPS, TableSpec
from tripmart.sources.lakehouse import Lakehouse

VIEWS = {"published_trips": (SILVER_TRIPS, RELEASED_TRIPS), "published_vendor_days": (GOLD_VENDOR_DAY, RELEASED_VENDOR_DAYS)}


class Releases:
    """The releases of a lakehouse's silver and gold tables."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        lake.declare(RELEASES)
        for view, (spec, stored) in VIEWS.items():
            lake.declare(stored)
            self._create_view(view, spec, stored)

    def _create_view(self, view: str, spec: TableSpec, stored: TableSpec) -> None:
        columns = ", ".join(spec.column_names)
        described = ", ".join(f"{c.name} COMMENT '{c.comment.replace(chr(39), chr(92) + chr(39))}'" for c in spec.columns)
        self.lake.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.lake.database(spec.layer)}.{view} ({described}) COMMENT '{spec.comment}' AS "
            f"SELECT {columns} FROM {self.lake.stored_name(stored)} "
            f"WHERE release = (SELECT max_by(release, published) FROM {self.lake.stored_name(RELEASES)})"
        )

    def write(self, silver: DataFrame) -> int:
        """Write silver and the gold mart made from it as a new release that nobody sees yet; returns its number."""
        release = time.time_ns()
        self.lake.append(RELEASED_TRIPS, silver.withColumn("release", F.lit(release)))
        trips, _ = self.read(release)
        self.lake.append(RELEASED_VENDOR_DAYS, vendor_activity(trips).withColumn("release", F.lit(release)))
        return release

    def publish(self, release: int) -> None:
        """Show a release to all who start reading from now on; an earlier one may be shown again."""
        if release != self.published():
            row = self.lake.spark.createDataFrame([(release, time.time_ns())], "release long, published long")
            self.lake.append(RELEASES, row.coalesce(1))

    def published(self) -> int | None:
        """The release that readers see, if there is any."""
        return self.lake.read(RELEASES).agg(F.max_by("release", "published").alias("release")).first().release

    def read(self, release: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Silver and gold of one release, by default the one published now.

        The frames stay with their release, so a job that takes several steps
        finishes on the tables it began with.
        """
        chosen = self.published() if release is None else release
        silver, gold = (
            self.lake.read(stored).where(F.col("release") == chosen).select(*spec.column_names) for spec, stored in VIEWS.values()
        )
        return silver, gold


def with_silver_trips(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """The gold rows and silver_trips: how many yellow silver trips there are of each vendor and day."""
    trips = silver.where(F.col("source") == YELLOW.name)
    counts = trips.groupBy(F.struct("vendor_id", trip_date("pickup_datetime").alias("trip_date")).alias("counted"))
    counts = counts.agg(F.count("*").alias("silver_trips"))
    joined = gold.join(counts, F.struct("vendor_id", "trip_date").eqNullSafe(F.col("counted")), "left")
    return joined.select(*gold.columns, F.coalesce("silver_trips", F.lit(0).cast("long")).alias("silver_trips"))
