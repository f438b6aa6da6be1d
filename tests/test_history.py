"""History from fetches that arrive in any order; names and numbers are made up for the tests."""

from datetime import datetime

from vidlake.operators.history import merge_observations, versions

SCHEMA = "entity string, id string, fetched_at timestamp_ntz, label string, amount bigint"


def test_late_fetches_give_the_same_history(spark):
    day = lambda d: datetime(2026, 1, d)
    rows = [("channel", "a", day(1), "A", 1), ("channel", "a", day(2), "A", 1), ("channel", "a", day(3), "B", 1), ("channel", "a", day(4), "A", 5), ("channel", "a", day(4), "A", 4),
            ("video", "a", day(2), "T", 0), ("channel", "a", day(3), "B", 1)]
    frame = lambda part: spark.createDataFrame(part, SCHEMA)
    want = [("channel", "a", 1, "A", 1, day(1), day(3), None), ("channel", "a", 2, "B", 1, day(3), day(4), 0), ("channel", "a", 3, "A", 5, day(4), None, 4),
            ("video", "a", 1, "T", 0, day(2), None, None)]
    for split in (0, 2, 5):
        late, early = rows[:split], rows[split:]
        observed = merge_observations(merge_observations(frame(early)), frame(late))
        assert sorted(tuple(r) for r in versions(observed).collect()) == want
    assert versions(frame([])).count() == 0
