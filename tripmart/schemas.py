"""Declared layer tables: columns, types and the descriptions kept in the catalog.

Every table and column carries a description so that SQL users can browse the
layers in the catalog. Core tables keep the fleet's own timestamp names; the
silver table gives both fleets common names and a ``source`` tag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tripmart.fleets import Fleet


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    comment: str


@dataclass(frozen=True)
class TableSpec:
    layer: str
    table: str
    columns: tuple[ColumnSpec, ...]
    comment: str
    partition_by: tuple[str, ...] = field(default=())
    # Rows are sorted by these within each written file, so Parquet min/max
    # statistics let range filters on them skip row groups.
    sort_by: tuple[str, ...] = field(default=())
    # External tables live at a fixed path under the lakehouse root, so their
    # files outlive the catalog entry (the audit copy of the raw loads).
    external: bool = False
    # When set, rows are stored in ``<table>_by_month``, partitioned (after
    # ``partition_by``) by the calendar month of this timestamp column, and the
    # declared name is a documented view with exactly ``columns``. Loads then
    # replace only the months they touch.
    month_of: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def stored_table(self) -> str:
        return f"{self.table}_by_month" if self.month_of else self.table

    @property
    def stored_partitions(self) -> tuple[str, ...]:
        return self.partition_by + ((MONTH_COLUMN,) if self.month_of else ())


MONTH_COLUMN = "pickup_month"
MONTH_COLUMN_COMMENT = "First day of the pickup month; the partition rows are replaced in."


_VENDOR = "Provider code, kept as text (1, 2, 5 or 6); null if the record has none."
_PICKUP = "Start of the trip in local time, to the second and without a time zone."
_DROPOFF = "End of the trip in local time; not always later than the start in uncleansed tables."
_AMOUNT = "Dollar total of the trip, negative for refunds; null if missing or unreadable."
_PASSENGERS = "People carried; null if not recorded, 0 if recorded as none."


def core_table(fleet: Fleet) -> TableSpec:
    return TableSpec(
        layer="core",
        table=f"{fleet.name}_trips",
        columns=(
            ColumnSpec("vendor_id", "STRING", _VENDOR),
            ColumnSpec(fleet.pickup, "TIMESTAMP", _PICKUP),
            ColumnSpec(fleet.dropoff, "TIMESTAMP", _DROPOFF),
            ColumnSpec("total_amount", "FLOAT", _AMOUNT),
            ColumnSpec("passenger_count", "FLOAT", _PASSENGERS),
        ),
        comment=(
            f"{fleet.name.capitalize()} fleet trips as loaded from the trip API: typed and limited to "
            "the load window but not cleansed. Kept as the audit source for later layers."
        ),
        sort_by=(fleet.pickup,),
        external=True,
        month_of=fleet.pickup,
    )


SILVER_TRIPS = TableSpec(
    layer="silver",
    table="trips_refined",
    columns=(
        ColumnSpec("vendor_id", "STRING", _VENDOR),
        ColumnSpec("pickup_datetime", "TIMESTAMP", _PICKUP),
        ColumnSpec("dropoff_datetime", "TIMESTAMP", _DROPOFF),
        ColumnSpec("total_amount", "DOUBLE", _AMOUNT),
        ColumnSpec("passenger_count", "INT", _PASSENGERS + " Truncated to a whole number."),
        ColumnSpec("source", "STRING", "Fleet the trip belongs to: yellow or green."),
    ),
    comment=(
        "Valid trips of every fleet under common column names: amount not negative, passengers "
        "known and pickup strictly before dropoff. Source for the gold marts."
    ),
    partition_by=("source",),
    sort_by=("pickup_datetime",),
    month_of="pickup_datetime",
)

SILVER_REJECTS = TableSpec(
    layer="silver",
    table="trips_rejected",
    columns=(
        ColumnSpec("vendor_id", "STRING", _VENDOR),
        ColumnSpec("pickup_datetime", "TIMESTAMP", _PICKUP),
        ColumnSpec("dropoff_datetime", "TIMESTAMP", _DROPOFF),
        ColumnSpec("total_amount", "DOUBLE", _AMOUNT),
        ColumnSpec("passenger_count", "DOUBLE", _PASSENGERS + " As stored, not truncated."),
        ColumnSpec("source", "STRING", "Fleet the trip belongs to: yellow or green."),
        ColumnSpec("fails_amount", "BOOLEAN", "Amount is missing, not a number or negative."),
        ColumnSpec("fails_passengers", "BOOLEAN", "Passenger count is missing or not a number."),
        ColumnSpec("fails_duration", "BOOLEAN", "Pickup is not strictly before dropoff."),
    ),
    comment="Quarantine of core trips that the silver rules drop, with the rules each one fails.",
    partition_by=("source",),
    sort_by=("pickup_datetime",),
    month_of="pickup_datetime",
)

SILVER_MONTHS = TableSpec(
    layer="silver",
    table="refined_months",
    columns=(
        ColumnSpec("source", "STRING", "Fleet of the core table."),
        ColumnSpec("pickup_month", "DATE", "First day of the pickup month."),
        ColumnSpec("core_rows", "BIGINT", "Core rows of the fleet and month when silver was built."),
        ColumnSpec("core_fingerprint", "BIGINT", "Order-free hash of those core rows."),
    ),
    comment="Fingerprint of the core rows behind each fleet and month of silver, used to refresh only changed months.",
)

CORE_CHANGES = TableSpec(
    layer="core",
    table="changed_months",
    columns=(
        ColumnSpec("source", "STRING", "Fleet whose core table a load wrote to."),
        ColumnSpec("pickup_month", "DATE", "First day of a month that the load may have changed."),
        ColumnSpec("load_run", "STRING", "The load that made the change."),
    ),
    comment="Months that loads wrote to core and that the later layers don't reflect yet.",
)

WINDOW_RUNS = TableSpec(
    layer="core",
    table="window_runs",
    columns=(
        ColumnSpec("run_id", "STRING", "One scheduled load of one window."),
        ColumnSpec("source", "STRING", "Fleet that the run loads."),
        ColumnSpec("window_start", "TIMESTAMP", "First pickup time of the window."),
        ColumnSpec("window_end", "TIMESTAMP", "End of the window, exclusive."),
        ColumnSpec("finished", "BOOLEAN", "False when the run begins, true once all layers hold its trips."),
        ColumnSpec("recorded_at", "TIMESTAMP", "When this state was reached."),
    ),
    comment="Which windows the scheduled loads began and finished.",
)

GOLD_VENDOR_DAY = TableSpec(
    layer="gold",
    table="trips_by_vendor_date",
    columns=(
        ColumnSpec("vendor_id", "STRING", "Code of the technology provider; null groups trips with no vendor."),
        ColumnSpec("trip_date", "DATE", "Calendar date the trips started."),
        ColumnSpec("total_trips", "INT", "Trips of the vendor that started on that date."),
        ColumnSpec(
            "is_above_average", "BOOLEAN",
            "True when the day's trips exceed the mean over all vendor-days in the table.",
        ),
    ),
    comment="Yellow fleet trips per vendor and pickup date, flagged against the mean vendor-day count.",
    sort_by=("trip_date",),
)

_RELEASE = ColumnSpec("release", "BIGINT", "Release the row belongs to.")

RELEASED_TRIPS = TableSpec(
    layer="silver",
    table="trips_by_release",
    columns=(*SILVER_TRIPS.columns, _RELEASE),
    comment="Valid trips of every release; readers use the view of the published one.",
    partition_by=("release", "source"),
    sort_by=("pickup_datetime",),
)

RELEASED_VENDOR_DAYS = TableSpec(
    layer="gold",
    table="vendor_days_by_release",
    columns=(*GOLD_VENDOR_DAY.columns, _RELEASE),
    comment="Vendor-day mart of every release; readers use the view of the published one.",
    partition_by=("release",),
)

RELEASES = TableSpec(
    layer="gold",
    table="releases",
    columns=(_RELEASE, ColumnSpec("published", "BIGINT", "Nanoseconds at which it was published; the latest counts.")),
    comment="Which release of silver and gold readers see.",
)

GOLD_COUNTS = TableSpec(
    layer="gold",
    table="vendor_day_counts",
    columns=(
        ColumnSpec("vendor_id", "STRING", "Code of the technology provider; null groups trips with no vendor."),
        ColumnSpec("trip_date", "DATE", "Calendar date the trips started."),
        ColumnSpec("total_trips", "INT", "Valid trips of the fleet, vendor and date."),
        ColumnSpec("source", "STRING", "Fleet the trips belong to."),
    ),
    comment=(
        "Valid trips per fleet, vendor and pickup date, kept by month so a refresh recounts only "
        "changed months; the vendor-day marts are flagged from these counts."
    ),
    partition_by=("source",),
    month_of="trip_date",
)

VENDOR_DAY_HISTORY = TableSpec(
    layer="gold",
    table="vendor_day_history",
    columns=(
        ColumnSpec("vendor_id", "STRING", "Code of the technology provider; null groups trips with no vendor."),
        ColumnSpec("trip_date", "DATE", "Calendar date the trips started."),
        ColumnSpec("valid_from", "TIMESTAMP", "Fetch time from which the count held."),
        ColumnSpec("valid_to", "TIMESTAMP", "Fetch time at which it changed, exclusive; null if it still holds."),
        ColumnSpec("total_trips", "INT", "Valid trips of the vendor and date in that period."),
    ),
    comment="Yellow fleet trips per vendor and pickup date, with every earlier count and when it held.",
    sort_by=("trip_date",),
)

LOAD_AUDIT = TableSpec(
    layer="core",
    table="load_audit",
    columns=(
        ColumnSpec("load_id", "BIGINT", "One run of the API loader over one pickup slice."),
        ColumnSpec("page_offset", "BIGINT", "Offset of the page within the load."),
        ColumnSpec("fleet", "STRING", "Fleet the load requested."),
        ColumnSpec("page_rows", "BIGINT", "Trip objects in the chosen response for the page."),
        ColumnSpec("running_total", "BIGINT", "Objects of the load up to and including this page."),
        ColumnSpec("complete", "BOOLEAN", "True when the load reached a short page with no gap."),
    ),
    comment="Rows per API page and running totals of every load, the ingestion audit trail.",
    partition_by=("fleet",),
)

INCOMPLETE_LOADS = TableSpec(
    layer="core",
    table="incomplete_loads",
    columns=(
        ColumnSpec("load_id", "BIGINT", "Load that never reached a short page."),
        ColumnSpec("fleet", "STRING", "Fleet the load requested."),
        ColumnSpec("slice_start", "TIMESTAMP", "Requested pickup slice start, inclusive."),
        ColumnSpec("slice_end", "TIMESTAMP", "Requested pickup slice end, exclusive."),
        ColumnSpec("good_pages", "BIGINT", "Distinct offsets with a good response."),
        ColumnSpec("bad_fetches", "BIGINT", "Failed, empty or cut-off responses of the load."),
    ),
    comment="API loads left out of the core tables because they are incomplete.",
    partition_by=("fleet",),
)


def stream_table(base: TableSpec, table: str, comment: str) -> TableSpec:
    """A stream-maintained copy of ``base`` with one partition per micro-batch and key.

    Writing each micro-batch into its own static partition makes a replayed
    batch overwrite, not repeat, what it wrote before.
    """
    keys = tuple(base.partition_by)
    return TableSpec(
        layer=base.layer,
        table=table,
        columns=base.columns + (ColumnSpec("batch_id", "BIGINT", "Micro-batch of the stream that wrote the rows."),),
        comment=comment,
        partition_by=keys + ("batch_id",),
        sort_by=base.sort_by,
    )


SILVER_STREAM = stream_table(
    SILVER_TRIPS, "trips_refined_stream",
    "Silver trips kept current by a stream over appended core rows; same rules as the silver table.",
)
REJECTS_STREAM = stream_table(
    SILVER_REJECTS, "trips_rejected_stream",
    "Quarantine of streamed core rows that fail a silver rule.",
)

CORE_STREAM = TableSpec(
    layer="core",
    table="trips_by_slice",
    columns=(
        ColumnSpec("fleet", "STRING", "Fleet the load requested."),
        ColumnSpec("vendor_id", "STRING", _VENDOR),
        ColumnSpec("pickup_datetime", "TIMESTAMP", _PICKUP),
        ColumnSpec("dropoff_datetime", "TIMESTAMP", _DROPOFF),
        ColumnSpec("total_amount", "FLOAT", _AMOUNT),
        ColumnSpec("passenger_count", "FLOAT", _PASSENGERS),
        ColumnSpec("slice_start", "TIMESTAMP", "Pickup slice the load covered, start inclusive."),
        ColumnSpec("slice_end", "TIMESTAMP", "Pickup slice the load covered, end exclusive."),
        ColumnSpec("slice_day", "DATE", "Calendar day of the slice start; the unit rows are replaced in."),
    ),
    comment="Core trips of every fleet kept current from streamed API fetches, one winning load per slice.",
    partition_by=("fleet", "slice_day"),
    sort_by=("pickup_datetime",),
)

PAGE_LOG = TableSpec(
    layer="core",
    table="page_log",
    columns=(
        ColumnSpec("page_id", "BIGINT", "Fetch id."),
        ColumnSpec("load_id", "BIGINT", "One run over one slice for one fleet."),
        ColumnSpec("fleet", "STRING", "Fleet the load requested."),
        ColumnSpec("slice_start", "TIMESTAMP", "Requested pickup slice start, inclusive."),
        ColumnSpec("slice_end", "TIMESTAMP", "Requested pickup slice end, exclusive."),
        ColumnSpec("page_offset", "BIGINT", "Requested offset."),
        ColumnSpec("page_limit", "INT", "Requested page size."),
        ColumnSpec("fetched_at", "TIMESTAMP", "When the response arrived."),
        ColumnSpec("status", "INT", "HTTP status of the response."),
        ColumnSpec("body", "STRING", "Response text."),
        ColumnSpec("batch_id", "BIGINT", "Micro-batch of the stream that logged the fetch."),
        ColumnSpec("slice_day", "DATE", "Calendar day of the slice start."),
    ),
    comment="Every API fetch as it arrived, the raw log the streamed core tables are rebuilt from.",
    # By batch so a replayed micro-batch overwrites its own fetches, then by
    # fleet and day so a rebuild reads only the days it touches.
    partition_by=("batch_id", "fleet", "slice_day"),
)

MERGED_PAGES = TableSpec(
    layer="core",
    table="page_log_merged",
    columns=(
        *(c for c in PAGE_LOG.columns if c.name != "batch_id"),
        ColumnSpec("generation", "BIGINT", "Merge run that wrote the row."),
    ),
    comment="API fetches of many small batches, stored again in few files per fleet and day.",
    partition_by=("generation", "fleet", "slice_day"),
)

FETCHED_PAGES = TableSpec(
    layer="core",
    table="api_page_log",
    columns=tuple(c for c in PAGE_LOG.columns if c.name not in ("batch_id", "slice_day")),
    comment="Every API fetch of the parallel loader, stored as soon as it is fetched so no page is fetched twice.",
    partition_by=("fleet",),
)
