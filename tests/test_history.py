"""The history of vendor-day counts against a plain version that replays every moment of a page log."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tests.test_faults import fetch, page_log, trip
from tripmart.fleets import YELLOW
from tripmart.plans.history import count_history
from tripmart.plans.ingest import PageLog

OTHER_SLICE = (dt.datetime(2023, 5, 2), dt.datetime(2023, 5, 3))


def counts_at(fetches: list[tuple], moment: dt.datetime) -> Counter:
    """Trips per vendor when only the fetches up to a moment are known."""
    pages: dict[int, dict[int, tuple]] = {}
    for row in sorted(fetches, key=lambda row: (row[7], row[0])):
        if row[7] <= moment and row[8] == 200:
            pages.setdefault(row[1], {})[row[5]] = row
    best: dict[tuple, tuple] = {}
    for chosen in pages.values():
        bodies, offset = [], 0
        while offset in chosen:
            row = chosen[offset]
            bodies.append(row[9])
            if row[9].count("total_amount") < row[6]:
                first = chosen[0]
                best[first[3]] = max(best.get(first[3], ((),)), ((first[7], first[0]), bodies))
                break
            offset += row[6]
    vendors: Counter = Counter()
    for _, bodies in best.values():
        for vendor in "12":
            vendors[vendor] += sum(body.count(f'"vendorid": "{vendor}"') for body in bodies)
        vendors[None] += sum(body.count("total_amount") - body.count("vendorid") for body in bodies)
    return +vendors


def random_log(chosen: random.Random) -> list[tuple]:
    """Made-up fetches of a few loads: pages fetched again, longer, shorter or in vain, some at one time."""
    fetches = []
    for page_id in range(60):
        load = chosen.randrange(6)
        trips = [trip(chosen.randrange(60), vendorid=chosen.choice(["1", "2", None])) for _ in range(chosen.choice([0, 1, 2, 2, 2]))]
        fetches.append(
            fetch(page_id, load, chosen.choice([0, 0, 2, 2, 4]), 2, trips, status=chosen.choice([200] * 5 + [500]),
                  second=chosen.randrange(50), slice_=OTHER_SLICE if load % 2 else (dt.datetime(2023, 5, 1), OTHER_SLICE[0]))
        )
    return fetches


def test_history_gives_the_counts_of_every_moment(spark):
    for seed in (1, 2, 3):
        fetches = random_log(random.Random(seed))
        periods = count_history(PageLog(page_log(spark, fetches)), YELLOW).collect()
        moments = sorted({row[7] for row in fetches})
        for moment in moments:
            held = [p for p in periods if p.valid_from <= moment and (p.valid_to is None or moment < p.valid_to)]
            assert {p.vendor_id: p.total_trips for p in held} == counts_at(fetches, moment), (seed, moment)
            assert len({p.vendor_id for p in held}) == len(held)
        ends = {(p.vendor_id, p.valid_to): p.total_trips for p in periods}
        assert all(ends.get((p.vendor_id, p.valid_from)) != p.total_trips for p in periods)
        assert any(p.valid_to for p in periods)


def test_history_of_an_empty_log(spark):
    assert count_history(PageLog(page_log(spark, [])), YELLOW).count() == 0
