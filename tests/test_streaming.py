"""Incremental loads: restarts, reruns without new files, late files and replayed batches."""

import glob
import os
import time

import pytest
from pyspark.sql import types as T
from sensorlake.sources.files import read_landing_files


def deliver(landing_dir, source, name, lines, day="2026-01-01"):
    path = os.path.join(landing_dir, source, f"dt={day}", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = time.time()
    os.utime(path, (stamp, stamp))
    return path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_split_into_numbered_lines(spark, scratch_dir):
    deliver(scratch_dir, "customer", "a.json", ["{}", "", "  ", '{"email":"x"}'])
    rows = sorted((r.source, r.file_path, r.line_no, r.body) for r in read_landing_files(spark, scratch_dir).collect())
    assert rows == [
        ("customer", "customer/dt=2026-01-01/a.json", 1, "{}"),
        ("customer", "customer/dt=2026-01-01/a.json", 2, ""),
        ("customer", "customer/dt=2026-01-01/a.json", 3, "  "),
        ("customer", "customer/dt=2026-01-01/a.json", 4, '{"email":"x"}'),
    ]
