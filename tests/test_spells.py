"""Burning spells over several deliveries against a plain loop over all detections."""

import random
from datetime import datetime, timedelta

from pyrocell.schemas import FIRE_DETECTIONS
from pyrocell.session import fresh_dir
from pyrocell.streaming import spells

START = datetime(2024, 7, 1)


def _fires(spark, rows):
    """Rows from (label number, position, cell, hours after the start, frp)."""
    out = []
    for i, (label, cell, hours, frp) in enumerate(rows):
        at = START + timedelta(hours=hours) if hours is not None else None
        known = {"source_row": label * 1000 + i, "snapshot": f"202407{label:02d}_000000", "latitude": cell / 10, "longitude": 5.0, "frp": frp, "satellite": "N",
                 "acq_date": at and f"{at:%Y-%m-%d}", "acq_time": at and at.hour * 100 + at.minute, "ingestion_time": START + timedelta(days=label)}
        out.append(tuple(known.get(f.name) for f in FIRE_DETECTIONS))
    return spark.createDataFrame(out, FIRE_DETECTIONS)


def _by_loop(rows, latest):
    seen = {}
    for label, cell, hours, frp in rows:
        if hours is not None and cell < 900:
            seen.setdefault((cell, hours), frp)
    want = []
    for cell, hours in sorted(seen):
        frp = seen[cell, hours]
        frp = None if frp != frp else frp
        if want and want[-1][0] == cell and hours - want[-1][2] <= 24:
            _, _, _, n, total = want[-1]
            want[-1][2:] = [hours, n + 1, total if frp is None else (total or 0) + frp]
        else:
            want.append([cell, hours, hours, 1, frp])
    return [(c / 10, START + timedelta(hours=a), START + timedelta(hours=b), n, f, latest > START + timedelta(hours=b + 24)) for c, a, b, n, f in want]


def test_spells_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(3)
    root = fresh_dir(spark, "t_spells")
    rows = []
    for label in range(1, 5):
        # The gap of 48 hours in cell 7 is closed by a detection that arrives last.
        new = [(label, rng.randrange(4), rng.randrange(300), rng.choice([1.0, 2.5, None, float("nan")])) for _ in range(15)]
        new += {1: [(1, 7, 0, 1.0), (1, 7, 48, 1.0), (1, 950, 3, 1.0), (1, 7, None, 1.0)], 4: [(4, 7, 24, None), (4, 7, 0, 9.0)]}.get(label, [])
        rows += new
        _fires(spark, new).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        for _ in range(1 + label % 2):  # a second run finds nothing new
            spells.follow_spells(spark, f"{root}/feed", f"{root}/alerts", f"{root}/table", f"{root}/_checkpoint")
        got = sorted(spells.read_spells(spark, f"{root}/table").drop("lon_round").collect())
        assert [tuple(r) for r in got] == _by_loop(rows, START + timedelta(days=label))
    assert [r for r in got if r.lat_round == 0.7][0].n_detections == 3


def test_no_detections_no_spells(spark):
    root = fresh_dir(spark, "t_no_spells")
    _fires(spark, []).write.parquet(f"{root}/feed")
    spells.follow_spells(spark, f"{root}/feed", f"{root}/alerts", f"{root}/table", f"{root}/_checkpoint")
    assert spells.read_spells(spark, f"{root}/table").collect() == []
