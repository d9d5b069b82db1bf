"""Feed pages, topic messages: parsing, failure reasons, decode and round trips."""

from __future__ import annotations

import datetime as dt
import json

MOVIE = {"id": 7, "title": "Ünïcode ☃ \"quoted\" \\ back", "overview": None, "release_date": "2020-01-01",
         "popularity": 1.5, "vote_average": 7.25, "vote_count": 12, "genre_ids": [1, 2], "extra": {"a": 1}}


def pages(spark):
    # Feed pages made up for the test, including error and broken bodies.
    ok = json.dumps({"page": 1, "results": [MOVIE, {"id": 8}], "total_pages": 9})
    rows = [
        (1, 1, 1, 200, ok),
        (2, 1, 2, 429, '{"status_message": "rate limited"}'),
        (3, 1, 3, 200, "{}"),
        (4, 1, 4, 200, '{"results": []}'),
        (5, 1, 5, 200, '{"results": [{"id": 1'),
        (6, 1, 6, 200, "<html>busy</html>"),
        (7, 1, 7, 200, '{"results": "none"}'),
        (8, 1, 8, 500, ok),
    ]
    return spark.createDataFrame(rows, "fetch_id long, run_id long, page int, status int, body string")


def test_raw_snapshot_round_trips(spark, scratch):
    from marquee.sources.snapshots import read_curated, read_raw_json, write_curated, write_raw_json
    from tests.rows import raw_rows

    raw = raw_rows(spark, {"id": 1}, {"id": 1}, {"id": 2, "title": None, "genre_ids": []})
    write_raw_json(raw, f"{scratch}/raw")
    back = read_raw_json(spark, f"{scratch}/raw")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    with open(f"{scratch}/array.json", "w", encoding="utf-8") as fh:
        json.dump([MOVIE, {"id": 9, "title": "x"}], fh)
    array = read_raw_json(spark, f"{scratch}/array.json", multiline=True).collect()
    assert sorted(r["id"] for r in array) == [7, 9] and array[0]["ingest_seq"] is None
    write_curated(raw, f"{scratch}/curated")
    assert read_curated(spark, f"{scratch}/curated").count() == 3
