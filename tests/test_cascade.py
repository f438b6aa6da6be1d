"""Parent changes against a plain version that judges and applies them in loops."""

import os
import random

import pytest

from vidlake.operators.cascade import apply_changes, judge_changes
from vidlake.plans import jobs
from vidlake.plans.loads import loaded

CHANGES = "change_id long, entity string, old_id string, new_id string"


def plainly(channels, categories, videos, comments, changes):
    """Outcome per change_id, and the rows (child, id, id_channel, id_category, id_video) that remain."""
    loaded_keys = {"channel": set(channels), "category": set(categories), "video": {v[0] for v in videos}}
    used = {"channel": {v[1] for v in videos}, "video": {c[1] for c in comments}, "category": set()}
    outcome, moves, taken = {}, {}, set()
    for number, entity, old, new in sorted(changes):
        if old not in loaded_keys.get(entity, ()) or any(e == entity and o == old and n < number for n, e, o, _ in changes):
            outcome[number] = "dropped"
        elif new in loaded_keys[entity] or (entity, new) in taken or (new is None and old in used[entity]):
            outcome[number] = "refused"
        else:
            outcome[number] = "applied"
            moves[entity, old] = new
            taken |= {(entity, new)} if new is not None else set()
    move = lambda entity, key: moves.get((entity, key), key)
    rows = {("video", move("video", v), move("channel", ch), move("category", ca), None) for v, ch, ca in videos if move("video", v) is not None}
    return outcome, rows | {("comment", c, None, None, move("video", v)) for c, v in comments}


@pytest.mark.parametrize("seed", range(3))
def test_changes_equal_a_plain_version(spark, seed):
    draw = random.Random(seed)
    channels, categories = [f"c{i}" for i in range(12)], [f"{i}" for i in range(6)]
    videos = [(f"v{i}", draw.choice(channels[:8]), draw.choice([*categories, None])) for i in range(20)]
    comments = [(f"k{i}", f"v{draw.randrange(12)}") for i in range(40)]
    keys = {"channel": "c", "video": "v", "category": "", "playlist": "p"}
    changes = [(i, e := draw.choice(list(keys)), f"{keys[e]}{draw.randrange(14)}", draw.choice([None, f"{keys[e]}{draw.randrange(30)}", f"{keys[e]}new", ""])) for i in range(60)]
    tables = {"channel": spark.createDataFrame([(c,) for c in channels], "id string"), "category": spark.createDataFrame([(c,) for c in categories], "id string"),
              "video": spark.createDataFrame(videos, "id string, id_channel string, id_category string"), "comment": spark.createDataFrame(comments, "id string, id_video string")}
    judged = judge_changes(tables, spark.createDataFrame(changes, CHANGES))
    outcome, rows = plainly(channels, categories, videos, comments, changes)
    assert {r["change_id"]: r["outcome"] for r in judged.collect()} == outcome and judged.count() == len(changes)
    after = apply_changes(tables, judged)
    found = [("video", *r, None) for r in after["video"].collect()] + [("comment", r[0], None, None, r[1]) for r in after["comment"].collect()]
    assert set(found) == rows and len(found) == len(rows)
    left = apply_changes(tables, judged.limit(0))
    assert left["channel"].count() == len(channels)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_changes(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    t = loaded(spark, path)
    ids = lambda rows, *columns: [tuple(r) if len(columns) > 1 else r[0] for r in rows.select(*columns).collect()]
    changes = ids(spark.read.parquet(f"{path}/parent_changes.parquet"), "change_id", "entity", "old_id", "new_id")
    _, rows = plainly(ids(t.channels, "id"), ids(t.categories, "id"), ids(t.videos, "id", "id_channel", "id_category"), ids(t.comments, "id", "id_video"), changes)
    found = jobs.cascade_parent_changes(spark, path).collect()
    assert {tuple(r) for r in found} == rows and len(found) == len(rows)
