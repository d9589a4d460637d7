"""Logs of live deliveries against a plain replay, one delivery after another, with stops in between."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest

from tidemark.streaming import logs

START = dt.datetime(2022, 10, 10)


def _deliveries():
    """Made-up recordings: late, repeated and shuffled rows, a recorder that stops for good, deliveries without it."""
    rng, found = random.Random(3), {}
    for file, end in (("a", 8 * 3600), ("b", 3 * 3600), ("c é", 8 * 3600)):
        second = rng.randrange(60)
        while second < end:
            for _ in range(rng.randrange(1, 40)):
                time = START + dt.timedelta(seconds=second + rng.random())
                late = rng.choice([0, 0, 0, 1, 5])
                for _ in range(rng.choice([1, 1, 2])):
                    found.setdefault(second // 900 + 1 + late, []).append((file, time))
                second += rng.choice([1, 5, 60, 61])
            second += rng.choice([30, 90, 4000])
    found.setdefault(3, []).extend([("a", None), ("never timed", None)])
    return [(START + dt.timedelta(minutes=15 * i), rng.sample(rows, len(rows))) for i, rows in sorted(found.items())]


def _written(spark, folder, deliveries):
    for i, (arrived_at, rows) in enumerate(deliveries):
        path = os.path.join(folder, "all", f"delivery={i:03d}")
        spark.createDataFrame([(arrived_at, *row) for row in rows], logs.DELIVERY_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i,) * 2)
    return os.path.join(folder, "all")


def _alerts(deliveries, silence=60):
    seconds, standing, log = {}, set(), []
    for arrived_at, rows in deliveries:
        for file, time in rows:
            if time is not None:
                seconds.setdefault(file, set()).add(time.replace(microsecond=0))
        now = {(f, p, s) for f, all_ in seconds.items() for p, s in zip(sorted(all_), sorted(all_)[1:]) if (s - p).total_seconds() > silence}
        for action, pairs in (("raised", now - standing), ("retracted", standing - now)):
            log += [(arrived_at, f, p, s, int((s - p).total_seconds()), action) for f, p, s in pairs]
        standing = now
    return sorted(log)


def _statuses(deliveries):
    last, status, log = {}, {}, []
    for arrived_at, rows in deliveries:
        for file, time in rows:
            if time is not None:
                last[file] = max(time, last.get(file, time))
        for file, time in last.items():
            now = "offline" if time < arrived_at - dt.timedelta(hours=1) else "online"
            if now != status.get(file):
                log.append((arrived_at, file, now, time))
            status[file] = now
    return sorted(log)


CASES = {"alerts": (logs.start_alert_log, logs.alert_log, _alerts), "statuses": (logs.start_status_log, logs.status_log, _statuses)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_log_goes_on_after_a_stop(spark, scratch_dir, name):
    start, read, replay = CASES[name]
    deliveries = _deliveries()
    everything, source = _written(spark, scratch_dir, deliveries), os.path.join(scratch_dir, "source")
    seen, at = [], 0
    for until in (7, 8, len(deliveries)):
        for i in range(at, until):
            shutil.copytree(f"{everything}/delivery={i:03d}", f"{source}/delivery={i:03d}", copy_function=shutil.copy2)
        at = until
        start(spark, source, f"{scratch_dir}/log", f"{scratch_dir}/checkpoint", files_per_trigger=5, available_now=True).awaitTermination()
        log = sorted(map(tuple, read(spark, f"{scratch_dir}/log").collect()))
        assert log == replay(deliveries[:until])
        assert set(seen) <= set(log)
        seen = log
    assert {row[-1 if name == "alerts" else 2] for row in seen} >= ({"raised", "retracted"} if name == "alerts" else {"online", "offline"})


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    """The checkpoint forgets that its last batch was done, as after a stop just before that was noted."""
    deliveries = _deliveries()
    source = _written(spark, scratch_dir, deliveries)
    for start, read, replay in CASES.values():
        target, checkpoint = (os.path.join(scratch_dir, f"{start.__name__}-{part}") for part in ("log", "checkpoint"))
        start(spark, source, target, checkpoint, files_per_trigger=9, available_now=True).awaitTermination()
        commits = os.path.join(checkpoint, "commits")
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
        start(spark, source, target, checkpoint, files_per_trigger=9, available_now=True).awaitTermination()
        assert sorted(map(tuple, read(spark, target).collect())) == replay(deliveries)
