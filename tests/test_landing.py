"""Landing readers on small landing files built here, with the odd shapes sources deliver.

All file contents below are made up for the tests.
"""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F
from playlake.plans.operators_view import explode_app_map
from playlake.sinks.landing import append_landing, batch_fingerprint

STAMP = dt.datetime(2025, 9, 1, 3, 15)


def _zip(entries):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in entries:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buffer.getvalue()


def _files(spark, items):
    rows = [(f"file:/lake/landing/20250901031500/{p}", STAMP, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


ARCHIVE = _zip(
    [
        ("d/", b""),
        ("d/1.csv", b"Time,Playercount\n2020-01-01 00:00,5\n\n2020-01-01 01:00,\n"),
        ("d/2.csv", b""),
        ("d/3.CSV", b"Time,Playercount\n2020-01-01 00:00,1\n"),
        ("d/a.txt", b"Donn\xe9es"),
    ]
)


def test_store_batch_keys_explode(spark):
    batch = b'[{"10": {"success": true, "data": {"store_appid": 10}}}, {"11": {"success": false}}, {"12": {}}]'
    files = _files(spark, [("store_details/batch-0000.json", batch), ("store_details/cut.json", b"[{")])
    rows = sorted((r.position, r.app_key, r.success) for r in explode_app_map(files).collect())
    assert rows == [(0, "10", True), (1, "11", False), (2, "12", None)]


def test_a_half_written_landing_folder_is_written_anew(spark, tmp_path):
    kept = spark.createDataFrame([(1, "stats", '{\n "a": 1\n}'), (2, "stats", '{"a":2}')], "request_id long, endpoint string, body string")
    folder = tmp_path / f"fetch-{batch_fingerprint(kept, 'request_id')}" / "endpoint=stats"
    folder.mkdir(parents=True)
    for _ in range(2):
        assert append_landing(spark, kept, str(tmp_path)).agg(F.sum("records")).first()[0] == 2
