"""The daily run: latest version wins, reruns append nothing, a failed gate loads nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.metrics import run_counters
from marquee.operators.quality import QualityGateError
from marquee.plans import etl, loads
from marquee.plans.etl import daily_run
from marquee.sources import warehouse
from tests.rows import movie_rows, new_table, raw_rows


def movie(movie_id, title, popularity, votes=10):
    return {"id": movie_id, "title": title, "overview": "x", "release_date": "2020-01-01",
            "popularity": popularity, "vote_average": 6.5, "vote_count": votes, "genre_ids": [1]}


def pages(spark, *bodies):
    # Feed pages made up for the test; later fetches carry later versions.
    rows = [(i, 1, page, 200, json.dumps({"results": results}), dt.datetime(2026, 1, 1, 0, i))
            for i, (page, results) in enumerate(bodies)]
    rows.append((99, 1, 9, 429, "slow down", dt.datetime(2026, 1, 1, 1, 0)))
    return spark.createDataFrame(rows, "fetch_id long, run_id long, page int, status int, body string, fetched_at timestamp")


def test_latest_version_loads_and_a_rerun_appends_nothing(spark, scratch):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1}), table)
    feed = pages(spark, (1, [movie(2, "old", 10.0), movie(3, "three", 60.0)]),
                 (2, [movie(2, "new", 120.0), movie(1, "known", 5.0)]))
    first = daily_run(feed, table, f"{scratch}/run1")
    assert sorted((r["movie_id"], r["title"], r["popularity_tier"]) for r in first.collect()) == [
        (2, "new", "High"), (3, "three", "Medium")]
    again = daily_run(feed, table, f"{scratch}/run2")
    assert again.count() == 0
    assert warehouse.read_warehouse(spark, table).count() == 3


def test_failed_gate_loads_nothing(spark, scratch):
    table = new_table()
    warehouse.ensure_table(spark, table)
    feed = pages(spark, (1, [movie(5, "bad votes", 10.0, votes=-1)]))
    with pytest.raises(QualityGateError):
        daily_run(feed, table, f"{scratch}/run")
    assert warehouse.read_warehouse(spark, table).count() == 0


def at_minute(spark, fetch_id, minute, results):
    row = (fetch_id, 1, 1, 200, json.dumps({"results": results}), dt.datetime(2026, 1, 2, 0, minute))
    return spark.createDataFrame([row], "fetch_id long, run_id long, page int, status int, body string, fetched_at timestamp")


def test_a_corrected_movie_loads_from_a_work_folder_whose_last_run_failed(spark, scratch):
    table, work = new_table(), f"{scratch}/work"
    padding = [movie(i, "other", 1.0) for i in range(10, 15)]
    with pytest.raises(QualityGateError):
        daily_run(at_minute(spark, 1, 0, [*padding, movie(5, "wrong", 10.0, votes=-1)]), table, work, run_id="first")
    added = daily_run(at_minute(spark, 2, 1, [movie(5, "right", 10.0)]), table, work, run_id="second")
    assert {r["movie_id"]: r["title"] for r in added.collect()}[5] == "right"
    checks = spark.read.parquet(f"{work}/quality_results").where("status = 'fail' and stage = 'transformed'")
    assert [(r["run_id"], r["check_name"]) for r in checks.collect()] == [("first", "rating_count_non_negative")]
    offsets = [tuple(r) for r in spark.read.parquet(f"{work}/topic").select("msg_partition", "msg_offset").collect()]
    assert len(set(offsets)) == len(offsets) == 7


def test_a_bad_record_stops_no_later_run(spark, scratch):
    table, work = new_table(), f"{scratch}/work"
    with pytest.raises(QualityGateError):
        daily_run(at_minute(spark, 1, 0, [movie(5, "wrong", 10.0, votes=-1), movie(6, "six", 1.0)]), table, work)
    added = daily_run(at_minute(spark, 2, 1, [movie(7, "seven", 10.0)]), table, work)
    assert [r["movie_id"] for r in added.collect()] == [7]
    counted = {(r["counter"], r["status"]): r["value"] for r in etl.stored_run_counters(spark, work).collect()}
    assert counted[("pipeline_runs", None)] == 2 and counted[("data_quality_checks", "fail")] == 1


def recorded_runs(spark):
    """Page rows made up for the test: sound runs, runs that fail, one without records, in mixed order."""
    bodies = {
        7: [movie(1, "known", 1.0), movie(2, "two", 1.0), movie(2, "two again", 70.0)],
        3: [movie(3, "three", 1.0, votes=-1), movie(4, "four", 1.0)],
        9: [movie(3, "three at last", 1.0), movie(2, "late", 1.0), {**movie(8, "no date", 1.0), "release_date": ""}],
        4: [{**movie(5, "odd date", 1.0), "release_date": "soon"}, movie(6, "six", 1.0)],
        5: [movie(2**40, "id too large", 1.0)],
        6: [],
        1: [movie(6, "six", 1.0), movie(10, "ten", 1.0)],
    }
    rows = [(run, run, 1, 200, json.dumps({"results": results}), dt.datetime(2026, 1, 1, hour)) for hour, (run, results) in enumerate(bodies.items())]
    rows.append((100, 6, 2, 500, "down", dt.datetime(2026, 1, 1, 9)))
    return spark.createDataFrame(rows, "fetch_id long, run_id long, page int, status int, body string, fetched_at timestamp")


def test_backfill_equals_one_daily_run_after_another(spark, scratch):
    feed, table, single = recorded_runs(spark), new_table(), new_table()
    for name in (table, single):
        warehouse.append_rows(movie_rows(spark, {"movie_id": 1}), name)
    ledger = {r["run_id"]: r for r in etl.backfill(feed, table, f"{scratch}/backfill").collect()}
    for place, run in enumerate([7, 3, 9, 4, 5, 6, 1]):
        try:
            loaded = daily_run(feed.where(F.col("run_id") == run), single, f"{scratch}/daily").count()
            state, failed = "success", []
        except QualityGateError as error:
            loaded, state, failed = 0, "failed", [r["check_name"] for r in error.report if r["status"] == "fail"]
        except Exception:  # curation stopped at a value
            loaded, state, failed = 0, "failed", []
        row = ledger[run]
        assert (row["position"], row["state"], row["failed_checks"], row["loaded"]) == (place + 1, state, failed, loaded), run
    assert [ledger[run]["records"] for run in (7, 3, 9, 4, 5, 6, 1)] == [3, 2, 3, 2, 1, 0, 2]
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, spark.table(single).collect()))


def test_backfill_goes_on_after_a_stop_at_any_step(spark, scratch, monkeypatch):
    feed, table, work = recorded_runs(spark), new_table(), f"{scratch}/backfill"
    early = feed.where("run_id in (7, 3)")
    append = warehouse.append_rows

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    def append_and_stop(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(etl, "quality_report", stop)
    with pytest.raises(RuntimeError):
        etl.backfill(early, table, work)
    monkeypatch.undo()
    for broken in (stop, append_and_stop):
        monkeypatch.setattr(warehouse, "append_rows", broken)
        with pytest.raises(RuntimeError):
            etl.backfill(early, table, work)
        monkeypatch.undo()
    assert sorted(r["movie_id"] for r in spark.table(table).collect()) == [1, 2]
    rows = etl.backfill(feed, table, work).collect()
    assert sorted((r["position"], r["run_id"], r["loaded"]) for r in rows) == [
        (1, 7, 2), (2, 3, 0), (3, 9, 1), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 1, 2)]
    assert sorted(r["movie_id"] for r in spark.table(table).collect()) == [1, 2, 3, 6, 10]
    assert sorted(map(str, etl.backfill(feed, table, work).collect())) == sorted(map(str, rows))
    assert spark.table(table).count() == 5
    counted = {(r["counter"], r["status"]): r["value"] for r in run_counters(etl.read_ledger(spark, work)).collect()}
    assert counted[("pipeline_runs", None)] == 7 and counted[("data_quality_checks", "fail")] >= 2


@pytest.mark.parametrize("load", [loads.append_catalog, loads.load_catalog_skip_existing, loads.upsert_catalog])
def test_a_batch_that_fails_its_checks_leaves_the_table_unchanged(spark, scratch, load):
    raw_rows(spark, {"id": 7, "vote_count": -1}).write.parquet(f"{scratch}/raw_movies.parquet")
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1}), table)
    with pytest.raises(QualityGateError):
        load(spark, scratch, table)
    assert [r["movie_id"] for r in warehouse.read_warehouse(spark, table).collect()] == [1]
