"""Fleet specifications: one value per fleet, so every job serves any fleet.

A fleet differs from another only in its timestamp prefix and in the column
layout of its yearly CSV export, so adding a fleet means adding one value.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Fleet:
    name: str
    prefix: str
    export_columns: tuple[str, ...]

    @property
    def pickup(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.prefix}_dropoff_datetime"

    @property
    def core_columns(self) -> tuple[str, ...]:
        return ("vendor_id", self.pickup, self.dropoff, "total_amount", "passenger_count")

    @property
    def api_keys(self) -> tuple[str, ...]:
        """Keys of one trip object in an API page body."""
        return ("vendorid", "passenger_count", "total_amount", self.pickup, self.dropoff)


# Header order of the yellow fleet's CSV export (public trip record layout).
YELLOW = Fleet(
    name="yellow",
    prefix="tpep",
    export_columns=(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    ),
)

# Header order of the green fleet's CSV export (public trip record layout).
GREEN = Fleet(
    name="green",
    prefix="lpep",
    export_columns=(
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
        "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge",
    ),
)

# A fleet that is about to be added; it has no core table yet.
BLUE = Fleet(
    name="blue",
    prefix="bpep",
    export_columns=(
        "vendorid", "booking_channel", "bpep_pickup_datetime", "bpep_dropoff_datetime", "PUlocationID",
        "DOlocationID", "passenger_count", "trip_distance", "wait_minutes", "fare_amount", "tip_amount",
        "tolls_amount", "total_amount", "payment_type", "congestion_surcharge", "shared_ride",
    ),
)

FLEETS: dict[str, Fleet] = {YELLOW.name: YELLOW, GREEN.name: GREEN}


def fleet(name: str | Fleet) -> Fleet:
    if isinstance(name, Fleet):
        return name
    try:
        return FLEETS[name]
    except KeyError:
        raise ValueError(f"unknown fleet {name!r}; known: {sorted(FLEETS)}") from None
