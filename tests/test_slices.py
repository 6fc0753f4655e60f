"""The sliced algorithms give the same answer with many slices as with one."""

import compare
from clubpulse.operators import quality
from clubpulse.sources.tables import ClubTables


def test_late_checkins_with_small_slices(spark, odd_dir):
    t = ClubTables.read(spark, odd_dir)
    problem = compare.diff(quality.late_checkins(t, slice_size=97), odd_dir,
                           quality.LATE_CHECKINS_SQL)
    assert problem is None, problem


def test_double_taps_with_long_window(spark, odd_dir):
    t = ClubTables.read(spark, odd_dir)
    sql = quality.DUPLICATE_CHECKINS_SQL.replace("gap_seconds <= 60", "gap_seconds <= 7200")
    assert sql != quality.DUPLICATE_CHECKINS_SQL
    problem = compare.diff(quality.duplicate_checkins(t, window_seconds=7200), odd_dir, sql)
    assert problem is None, problem
