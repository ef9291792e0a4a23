"""Warm spells on small made-up records."""

from __future__ import annotations

import datetime

from fieldkit.plans.warmth import warm_spells_of


def test_spells_cross_the_turn_of_the_year_and_end_at_gaps(spark):
    first = datetime.date(2010, 12, 1)
    warm = {datetime.date(2010, 12, 30) + datetime.timedelta(i): 100 + i for i in range(4)}  # 30 December to 2 January
    warm |= {datetime.date(2011, 1, 20): 90, datetime.date(2011, 1, 21): 90, datetime.date(2011, 1, 23): 90}  # the 22nd is missing
    days = [d for d in (first + datetime.timedelta(i) for i in range(90)) if d != datetime.date(2011, 1, 22)]
    rows = [("s", f"{d:%Y%m%d}", "TMAX", warm.get(d, 10), None) for d in days]
    rows += [("s", f"{d.replace(year=d.year - 1):%Y%m%d}", "TMAX", 10, None) for d in days]  # a winter without warm days before
    rows += rows[:40] + [("s", "20110122", "TMAX", 95, "X"), ("s", "20110231", "TMAX", 999, None), ("s", "2011", "TMAX", 999, None),
                         ("s", "20110122", "TMAX", None, None), ("s", "20110122", "TMIN", 95, None), ("alone", "20120229", "TMAX", 5, None)]
    table = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    got = [tuple(r) for r in warm_spells_of(table).collect()]
    assert got == [("s", datetime.date(2010, 12, 30), datetime.date(2011, 1, 2), 4, 10.3, (90 + 91 + 92 + 93) / 10)]
    assert warm_spells_of(table.limit(0)).count() == 0
