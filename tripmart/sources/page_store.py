"""The stored page log: small batches as streams write them, merged into few files without a gap for readers.

Streams add a batch every few minutes, each with files of its own per fleet and day.
``merge`` copies the batches added since the last merge into a new generation of large
files. Readers use a view that names the generations and the first batch to read beside
them, so one change of the view moves them from the small files to the large ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import FETCHED_PAGES, MERGED_PAGES, PAGE_LOG
from tripmart.sources.lakehouse import Lakehouse

PAGES_PER_FILE = 64
COLUMNS = FETCHED_PAGES.column_names


class PageStore:
    """The page log of a lakehouse."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.name = f"{lake.database('core')}.pages"
        lake.declare(PAGE_LOG)
        lake.declare(MERGED_PAGES)
        if not lake.spark.catalog.tableExists(self.name):
            self._show([], -1)

    def append(self, batch_id: int, pages: DataFrame) -> None:
        """Store a batch; storing it again replaces it. Ids have to grow from batch to batch."""
        rows = pages.withColumn("slice_day", F.to_date("slice_start"))
        self.lake.overwrite_partition(PAGE_LOG, rows, {"batch_id": str(batch_id)})

    def read(self) -> DataFrame:
        """Every page once, in whichever file it is."""
        for spec in (PAGE_LOG, MERGED_PAGES):
            self.lake.spark.catalog.refreshTable(self.lake.stored_name(spec))
        return self.lake.spark.table(self.name)

    def merge(self, through: int | None = None, again: bool = False, before_switch: Callable[[], None] | None = None) -> int:
        """Merge the batches not merged yet, up to ``through``; returns how many there were.

        While a stream is running, leave out its newest batch, which it may still
        replace. ``again`` also merges the files of earlier merges. Readers see the old
        files until the last step, which changes the view. A run that stops before it
        leaves files that nobody reads. Those and merged batches stay in storage, for its
        own rules to expire. ``before_switch`` is called when
        all files are written.
        """
        generations, last = self._shown()
        batches = self.lake.read(PAGE_LOG).where(F.col("batch_id") > last)
        if through is not None:
            batches = batches.where(F.col("batch_id") <= through)
        found = batches.agg(F.count_distinct("batch_id").alias("batches"), F.max("batch_id").alias("last")).first()
        again = again and len(generations) > 1
        if not found.batches and not again:
            return 0
        generation = time.time_ns()  # a name of its own, whatever a stopped run may have left
        rows = batches.select("*")
        if again:
            earlier = self.lake.read(MERGED_PAGES).where(F.col("generation").isin(generations))
            rows = rows.unionByName(earlier.withColumnRenamed("generation", "batch_id"))
        self.lake.append(MERGED_PAGES, _gathered(rows).withColumn("generation", F.lit(generation)))
        if before_switch is not None:
            before_switch()
        self._show([generation] if again else [*generations, generation], last if found.last is None else found.last)
        return found.batches

    def _shown(self) -> tuple[list[int], int]:
        """The generations that readers see, and the last batch that these hold."""
        rows = self.lake.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        values = {row["key"]: row["value"] for row in rows}
        return [int(g) for g in values["generations"].split(",") if g], int(values["last_batch"])

    def _show(self, generations: list[int], last: int) -> None:
        columns = ", ".join(f"`{name}`" for name in COLUMNS)
        described = ", ".join(f"`{c.name}` COMMENT '{c.comment}'" for c in FETCHED_PAGES.columns)
        chosen = ", ".join(map(str, generations)) or "NULL"
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({described}) COMMENT 'Every API fetch, each once.' "
            f"TBLPROPERTIES ('generations' = '{','.join(map(str, generations))}', 'last_batch' = '{last}') AS "
            f"SELECT {columns} FROM {self.lake.stored_name(PAGE_LOG)} WHERE batch_id > {last} UNION ALL "
            f"SELECT {columns} FROM {self.lake.stored_name(MERGED_PAGES)} WHERE generation IN ({chosen})"
        )


def _gathered(rows: DataFrame) -> DataFrame:
    """The rows dealt so that a fleet's day is written in few files: never more than it had batches."""
    pages = F.ceil(F.count("*") / PAGES_PER_FILE)
    files = rows.groupBy("fleet", "slice_day").agg(F.least(F.count_distinct("batch_id"), pages).alias("files"))
    dealt = rows.join(files, ["fleet", "slice_day"])
    return dealt.repartition("fleet", "slice_day", F.pmod(F.xxhash64("page_id"), "files")).drop("batch_id", "files")
