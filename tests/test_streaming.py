"""Streaming jobs end equal to their batch jobs, whatever the arrival order, batch split or restarts."""

import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq

from playlake.lake import Lake, work_folder
from playlake.plans import fetch
from playlake.streaming import fetch as streaming_fetch
from tests.compare import normalize


def _split(folder: str, table: str, source: str, pieces: int, seed: int) -> list[str]:
    """Write the table's rows as ``pieces`` files in a shuffled order; returns the file paths."""
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    order = list(range(data.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for k in range(pieces):
        part = data.take(order[k::pieces])
        path = os.path.join(source, f"{table}-{k:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _arrivals(spark, sf, tables, pieces=4, seed=7):
    source = work_folder(spark, "arrivals")
    os.makedirs(source)
    for t in tables:
        _split(sf, t, source, pieces, seed)
    return source


def test_fetch_outcomes_stream_equals_batch(spark, sf001):
    source = _arrivals(spark, sf001, ["fetch_log"], pieces=3, seed=5)
    # Replay one file under a second name: its lines arrive twice.
    first = sorted(os.listdir(source))[0]
    pq.write_table(pq.read_table(os.path.join(source, first)), os.path.join(source, "fetch_log-replay.parquet"))
    got = streaming_fetch.stream_fetch_outcomes(spark, source, work_folder(spark, "s"), files_per_batch=1)
    want = fetch.final_fetch_outcomes(Lake(sf001).read(spark, "fetch_log"))
    assert _rows(got) == _rows(want)
