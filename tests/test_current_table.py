"""The stored table of current detections: equal to a merge of all fetches, and only touched days are written."""

from pyspark.sql import functions as F

from pyrocell.operators.current_table import day_folders, merge_newer, read_current, watermark
from pyrocell.operators.identity import current_detections
from pyrocell.session import fresh_dir
from pyrocell.sources.tables import read_table
from tests.conftest import rows_of


def test_merging_in_steps_equals_one_merge(spark, odd):
    fires = read_table(spark, odd, "fire_detections")
    labels = [r[0] for r in fires.select("snapshot").distinct().orderBy("snapshot").collect()]
    root, seen = fresh_dir(spark, "t_current"), {}
    for label in (labels[3], labels[-3], labels[-2]):
        before = day_folders(spark, root)
        known = fires.where(F.col("snapshot") <= label)
        assert merge_newer(known, root) == label == watermark(spark, root)
        assert rows_of(read_current(spark, root).collect()) == rows_of(current_detections(known).collect())
        seen[label] = before, day_folders(spark, root)
    before, after = seen[labels[-2]]
    kept = {day for day, path in before.items() if after[day] == path}
    assert kept and kept != set(after)
    assert merge_newer(known, root) == labels[-2] and day_folders(spark, root) == after  # no newer fetch


def test_fetch_without_valid_detections_moves_the_watermark(spark):
    columns = "source_row long, snapshot string, latitude double, longitude double, acq_date string, acq_time long, satellite string, bright_ti4 double, bright_ti5 double, frp double, confidence string, daynight string, version string"
    row = lambda i, label, lat, day: (i, label, lat, 1.0, day, 1200, "N", 300.0, 290.0, 1.0, "n", "D", "2")
    root = fresh_dir(spark, "t_current")
    rows = [row(1, "A", 1.0, None), row(2, "A", 2.0, "2024-07-01"), row(3, "A", 3.0, "odd: day/[1]")]
    assert merge_newer(spark.createDataFrame(rows[:0], columns), root) is None
    assert merge_newer(spark.createDataFrame(rows, columns), root) == "A"
    rows += [row(4, "B", None, "2024-07-01")]
    assert merge_newer(spark.createDataFrame(rows, columns), root) == "B"
    rows += [row(5, "C", 1.0, None), row(6, "C", 3.0, "odd: day/[1]")]
    assert merge_newer(spark.createDataFrame(rows, columns), root) == "C" == watermark(spark, root)
    got = {r.latitude: (r.acq_date, r.first_snapshot, r.last_snapshot, r.n_fetches) for r in read_current(spark, root).collect()}
    assert got == {1.0: (None, "A", "C", 2), 2.0: ("2024-07-01", "A", "A", 1), 3.0: ("odd: day/[1]", "A", "C", 2)}
