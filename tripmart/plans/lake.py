"""Per-run lakehouse for jobs that publish tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tripmart.session import run_folder, use_wall_clock
from tripmart.sources.lakehouse import Lakehouse


def fresh_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A lakehouse of its own under the shared folder, with namespaces unique to this run."""
    use_wall_clock(spark)
    tag = uuid.uuid4().hex[:10]
    return Lakehouse(spark, run_folder(spark, label), prefix=f"{label}_{tag}_")
