"""Monthly occupancy against marking every night of every room."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import Counter

from ledgerline.operators.hotel import room_occupancy_by_month
from ledgerline.sources.tables import BOOKINGS, ROOMS

DAY = dt.timedelta(days=1)


def test_random_stays_equal_a_count_night_by_night(spark):
    rng = random.Random(4)
    first = dt.date(2024, 1, 20)
    rooms = [(i, str(i), rng.choice(["Double", "double", "Suite"]), None, 1) for i in range(12)]
    stays = []
    for i in range(400):
        begin = first + DAY * rng.randrange(500)
        # Room 0 has a third of all stays; a few last for months, end before they begin or lack a date.
        end = rng.choice([begin + DAY * rng.randint(-2, 9), begin + DAY * rng.randint(1, 130), None])
        status = rng.choice(["Confirmed", "confirmed", "CONFÍRMED", "Confirmed ", "Cancelled", None])
        stays.append((i, 1, rng.choice([0, rng.randrange(14), rng.randrange(14)]), begin, end, status, None))
    kinds = {room: kind for room, _, kind, _, _ in rooms}
    nights = {
        (room, begin + DAY * n)
        for _, _, room, begin, end, status, _ in stays
        if end and room in kinds and status in ("Confirmed", "confirmed", "CONFÍRMED")
        for n in range((end - begin).days)
    }
    taken = Counter((f"{night:%Y-%m}", kinds[room]) for room, night in nights)
    expected = {
        (month, kind, n, calendar.monthrange(*map(int, month.split("-")))[1] * sum(k == kind for k in kinds.values()))
        for (month, kind), n in taken.items()
    }
    got = room_occupancy_by_month(spark.createDataFrame(stays, BOOKINGS), spark.createDataFrame(rooms, ROOMS)).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)
