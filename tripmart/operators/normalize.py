"""Typing, renaming, tagging and stacking of fleet frames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.fleets import Fleet, fleet as as_fleet
from tripmart.functions import (
    grouped_number_is_valid,
    integer_text_is_valid,
    parse_grouped_number,
    parse_int_lenient,
    parse_us_timestamp,
    us_timestamp_is_valid,
)

# The six columns every fleet shares once names are made common.
TRIP_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "total_amount", "source")


class ParseError(ValueError):
    """Raised by a strict load when a typed column holds text that does not parse."""


def export_checks(fleet: Fleet) -> dict[str, object]:
    """Strict validity predicate of each typed export column, by header name."""
    return {
        fleet.pickup: us_timestamp_is_valid(fleet.pickup),
        fleet.dropoff: us_timestamp_is_valid(fleet.dropoff),
        "passenger_count": integer_text_is_valid("passenger_count"),
        "total_amount": grouped_number_is_valid("total_amount"),
    }


def parse_errors(raw: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Distinct invalid texts of the typed columns of one raw export, with their counts.

    One scan; each bad cell becomes a (column, text) row that a partially
    aggregated ``groupBy`` counts, so only distinct bad values are shuffled.
    """
    fl = as_fleet(fleet)
    checks = export_checks(fl)
    cells = F.array(
        *[
            F.when(~ok, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
            for name, ok in checks.items()
        ]
    )
    any_bad = reduce(lambda a, b: a | b, [~ok for ok in checks.values()])
    return (
        raw.where(any_bad)
        .select(F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("cell"))
        .groupBy(F.lit(fl.name).alias("source"), "cell.column_name", "cell.raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def normalize_export(raw: DataFrame, fleet: Fleet | str, strict: bool = False) -> DataFrame:
    """Type the five analysis columns of a CSV export and pass every other column through.

    ``vendor_id`` keeps the code as text, timestamps read ``MM/dd/yyyy hh:mm:ss a``,
    the passenger count becomes INT (``1.0`` truncates) and the amount drops its
    grouping commas. Lenient mode turns unreadable text into null; strict mode
    first checks the whole export and fails, writing nothing, if any value in
    those columns does not parse.
    """
    fl = as_fleet(fleet)
    if strict:
        bad = parse_errors(raw, fl).limit(1).collect()
        if bad:
            row = bad[0]
            raise ParseError(
                f"{fl.name} export column {row['column_name']} holds unparsable text {row['raw_value']!r}"
            )
    return raw.withColumnsRenamed({"VendorID": "vendor_id"}).withColumns(
        {
            fl.pickup: parse_us_timestamp(fl.pickup),
            fl.dropoff: parse_us_timestamp(fl.dropoff),
            "passenger_count": parse_int_lenient("passenger_count"),
            "total_amount": parse_grouped_number("total_amount"),
        }
    )


def common_names(df: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Drop the fleet prefix from the timestamp names and tag the rows with the fleet."""
    fl = as_fleet(fleet)
    return df.withColumnsRenamed(
        {fl.pickup: "pickup_datetime", fl.dropoff: "dropoff_datetime"}
    ).withColumn("source", F.lit(fl.name))


def union_fleets(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack same-shaped fleet frames by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_wide(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Stack normalized exports of any fleets at full width.

    Names are made common and each row tagged; a column one fleet lacks is null
    in that fleet's rows. The six trip columns come first, the rest follow in
    order of first appearance.
    """
    tagged = [common_names(df, name) for name, df in frames.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    rest: list[str] = []
    for df in tagged:
        rest += [c for c in df.columns if c not in TRIP_COLUMNS and c not in rest]
    return stacked.select(*TRIP_COLUMNS, *rest)
