"""Releases appear whole or not at all; failed downloads are tried again in rounds."""

from __future__ import annotations

import hashlib

import pytest

from driftwood.sources import fetch, releases
from tests.helpers import rows_of


def bodies(spark, files):
    return spark.createDataFrame(list(files.items()), "file_name string, body string")


def found(spark, store):
    """What a reader finds: each object's bytes, checked against the list."""
    out = {}
    for row in releases.read_release(spark, store).collect():
        with open(row.path, "rb") as stored:
            data = stored.read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (row.size_bytes, row.sha256)
        out[row.object_name] = data.decode()
    return out


def test_release(spark, scratch, monkeypatch):
    assert found(spark, scratch) == {}
    old = {"a.csv": "é\n", "b.csv": None, "c.bak": "x", "D.CSV": "x"}
    first = rows_of(releases.publish_release(bodies(spark, old), scratch))
    assert found(spark, scratch) == {"data/a.csv": "é\n", "data/b.csv": ""}
    assert rows_of(releases.publish_release(bodies(spark, old), scratch)) == first
    assert releases.current_release(spark, scratch)[0] == 0
    new = {"a.csv": "new", "e.csv": "e"}
    with monkeypatch.context() as patch:
        patch.setattr(releases, "put_if_absent", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            releases.publish_release(bodies(spark, new), scratch)
    assert found(spark, scratch) == {"data/a.csv": "é\n", "data/b.csv": ""}
    releases.publish_release(bodies(spark, new), scratch)
    assert found(spark, scratch) == {"data/a.csv": "new", "data/e.csv": "e"}


def test_failed_downloads_are_tried_again(spark, scratch):
    links = spark.createDataFrame([(n, f"file://{scratch}/{n}") for n in ("here.csv", "late.csv", "never.csv")],
                                  "file_name string, url string")
    waits = []

    def sleep(seconds):
        waits.append(seconds)
        if len(waits) == 2:
            with open(f"{scratch}/late.csv", "w") as out:
                out.write("x\n")

    with open(f"{scratch}/here.csv", "w") as out:
        out.write("y\n")
    got = fetch.in_rounds(links, "file_name", lambda rows: fetch.download_files(rows, f"{scratch}/landing"), 4, 5.0, sleep)
    assert {r.file_name: r.size_bytes for r in got.collect()} == {"here.csv": 2, "late.csv": 2, "never.csv": None}
    assert waits == [5.0, 10.0, 15.0]
