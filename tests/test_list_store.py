"""The stored bot list equals a plain one after every batch, with few files left."""

from __future__ import annotations

import random

from botsift.config import SWEEP, TOUCH
from botsift.operators import registry as R
from botsift.streaming.store import SnapshotStore


def _plain(listed: dict, hot: dict, seen: set, now: int, release: str) -> dict:
    kept = {ip: entry for ip, entry in listed.items()
            if entry[1] is None or now - entry[1] <= 600 or ip in hot or (release == TOUCH and ip not in seen)}
    return kept | {ip: (n, now) for ip, n in hot.items()}


def test_list_after_each_batch(spark, tmp_path):
    rng = random.Random(3)
    start = {"old": (5, 100), "undated": (None, None)}
    for release in (SWEEP, TOUCH):
        root, listed, lists = str(tmp_path / release), dict(start), {-1: start}
        store = SnapshotStore(root, spark.createDataFrame([(ip, *entry) for ip, entry in start.items()], R.REGISTRY_SCHEMA), full_every=3)
        for batch in range(10):
            now = 500 + 250 * batch
            hot = {f"ip{rng.randrange(4)}": rng.randrange(20, 50) for _ in range(rng.randrange(3))}
            seen = set(hot) | {f"ip{rng.randrange(4)}", "old" if batch == 5 else "ip9"}
            detections = spark.createDataFrame(list(hot.items()), "ip string, requests long")
            for _ in range(2):  # the second time as a retry
                store.write(R.changes(store.read(spark, batch - 1), detections, spark.createDataFrame([(ip,) for ip in seen], "ip string"),
                                      now, 600, release), batch)
            listed = lists[batch] = _plain(listed, hot, seen, now, release)
            assert {row.ip: (row.requests, row.added_time) for row in store.newest(spark).collect()} == listed
        assert store.newest_batch(spark) == 9 and SnapshotStore(root).newest_batch(spark) == 9
        assert {row.ip: (row.requests, row.added_time) for row in SnapshotStore(root).read(spark, 8).collect()} == lists[8]
        kept = {path.name for path in (tmp_path / release / "changes").iterdir()}
        assert "batch_id=000000000000" not in kept and len(kept) < 7
