"""Bringing in a new fleet: typing its export like the others and reporting how its columns fit."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import BLUE, FLEETS, Fleet
from tripmart.operators.normalize import common_names, normalize_export
from tripmart.session import run_folder
from tripmart.sources.tables import TripTables


def common_name(header: str, fleet: Fleet) -> str:
    """The name that an export column of a fleet has in the tables of all fleets."""
    names = {"vendorid": "vendor_id", fleet.pickup.lower(): "pickup_datetime", fleet.dropoff.lower(): "dropoff_datetime"}
    return names.get(header.lower(), header)


def known_columns(fleets=tuple(FLEETS.values())) -> list[str]:
    """Common names of all columns that the exports of these fleets have."""
    return list(dict.fromkeys(common_name(header, fleet) for fleet in fleets for header in fleet.export_columns))


def onboard_export(raw: DataFrame, fleet: Fleet, path: str, known: list[str] | None = None) -> DataFrame:
    """Write a fleet's typed trips to a new folder and report on every column.

    Headers are matched with the ``known`` names whatever their case and order. Known
    columns that the export lacks are missing in the folder too; those it adds are
    kept. Returns column_name, status (shared, lacking or added), filled_rows (values
    after typing) and unparsed_rows (texts that typing couldn't read), counted
    during the write, so the export is read once.
    """
    known = known_columns() if known is None else known
    spelling = {name.lower(): name for name in known}
    headers = {common_name(header, fleet): header for header in raw.columns}
    headers = {spelling.get(name.lower(), name): header for name, header in headers.items()}
    rows = raw.select(*raw.columns, F.struct(*raw.columns).alias("export_row"))
    typed = common_names(normalize_export(rows, fleet), fleet)
    typed = typed.select(*(F.col(name).alias(name) for name in headers), "source", "export_row")

    seen = Observation(f"columns_{uuid.uuid4().hex[:8]}")
    counts = []
    for i, (name, header) in enumerate(headers.items()):
        lost = F.col(name).isNull() & F.col("export_row")[header].isNotNull()
        counts += [F.count(F.col(name)).alias(f"filled_{i}"), F.count_if(lost).alias(f"unparsed_{i}")]
    typed.observe(seen, *counts).drop("export_row").write.parquet(path)
    found = seen.get
    report = [
        (name, "shared" if name in known else "added", found.get(f"filled_{i}", 0), found.get(f"unparsed_{i}", 0))
        for i, name in enumerate(headers)
    ]
    report += [(name, "lacking", 0, 0) for name in known if name not in headers]
    schema = "column_name string, status string, filled_rows long, unparsed_rows long"
    return raw.sparkSession.createDataFrame(report, schema)


def fleet_onboarding_check(spark: SparkSession, folder: str) -> DataFrame:
    """How the columns of the blue fleet's export fit those of the others, with its typed trips written."""
    raw = TripTables(spark, folder).export(BLUE)
    return onboard_export(raw, BLUE, f"{run_folder(spark, 'onboarding')}/blue_trips")
