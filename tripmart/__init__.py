"""tripmart: a PySpark engine for taxi trip records.

It loads trips from paged JSON API responses and CSV exports, types and
cleanses them, stacks any number of fleets into one schema, publishes
documented core, silver and gold tables, and reports vendor activity,
monthly revenue and hourly occupancy. Every step is a DataFrame function so
that Catalyst plans the whole job and the work spreads over the cluster.
"""

from tripmart.fleets import FLEETS, GREEN, YELLOW, Fleet, fleet

__all__ = ["FLEETS", "GREEN", "YELLOW", "Fleet", "fleet"]
