"""A stand-in for the trip API: the paged source reading made-up trips from a folder instead of the network."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import fleet as as_fleet
from tripmart.sources import api


class ReplayReader(api.TripApiReader):
    """Answers each request from the folder that ``url`` names, as the API would."""

    def _fetch(self, start: str, end: str, offset: int) -> tuple[int, str | None]:
        fl = as_fleet(self.fleet)
        path = os.path.join(self.url, f"fleet={fl.name}", f"slice={start.replace(':', '')}")
        objects = []
        for name in sorted(os.listdir(path)) if os.path.isdir(path) else []:
            if name.startswith("part-"):
                with open(os.path.join(path, name), encoding="utf-8") as handle:
                    objects += [json.loads(line) for line in handle if line.strip()]
        keys = (fl.pickup, fl.dropoff, "vendorid", "total_amount", "passenger_count")
        objects.sort(key=lambda o: tuple((o.get(k) is not None, o.get(k) or "") for k in keys))
        return 200, json.dumps(objects[offset : offset + self.page_size])


class ReplaySource(api.TripApiSource):
    @classmethod
    def name(cls) -> str:
        return "trip_replay"

    def reader(self, schema) -> ReplayReader:
        return ReplayReader(self.options)


def write_replay(trips: DataFrame, folder: str) -> None:
    """Write trip objects (fleet, slice_start and o, the text values) as JSON lines per fleet and slice."""
    trips.select(
        "fleet", F.date_format("slice_start", "yyyy-MM-dd'T'HHmmss").alias("slice"), F.to_json("o").alias("value")
    ).write.partitionBy("fleet", "slice").text(folder)


def replayed_pages(spark: SparkSession, folder: str, fleet: str, slices=None, **options) -> DataFrame:
    spark.dataSource.register(ReplaySource)
    if slices is not None:
        options["slices"] = json.dumps(slices)
    texts = {key: str(value) for key, value in options.items()}
    return spark.read.format("trip_replay").options(url=folder, fleet=fleet, **texts).load()
