"""Streams: restarts add nothing, results equal the batch form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.plans import streams
from marquee.sources import warehouse
from marquee.streaming import drain
from marquee.streaming import metrics as live
from marquee.streaming.curate_stream import latest_versions, set_aside, stream_into_table
from marquee.streaming.sources import file_stream, topic_stream
from tests.rows import movie_rows, new_table


def write_messages(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, value string")
    df.select("msg_partition", "msg_offset", "msg_ts", F.lit(None).cast("binary").alias("msg_key"),
              F.col("value").cast("binary").alias("value")).coalesce(1).write.mode("append").parquet(folder)


def msg(offset, ts_minute, body, partition=0):
    return (partition, offset, dt.datetime(2026, 1, 1, 0, ts_minute), body)


def test_drain_restart_adds_nothing_twice(spark, scratch):
    topic = f"{scratch}/topic"
    write_messages(spark, topic, [msg(0, 0, '{"id": 1, "title": "a"}'), msg(1, 1, "{bad")], "part1")
    snap, ckpt = f"{scratch}/snap", f"{scratch}/ckpt"
    first = drain.drain_topic(topic_stream(spark, folder=topic), snap, ckpt)
    assert first.count() == 2
    again = drain.drain_topic(topic_stream(spark, folder=topic), snap, ckpt)
    assert again.count() == 2
    write_messages(spark, topic, [msg(2, 2, '{"id": 2, "title": "b"}')], "part2")
    more = drain.drain_topic(topic_stream(spark, folder=topic), snap, ckpt)
    rows = sorted((r["msg_offset"], r["id"], r["corrupt"] is not None) for r in more.collect())
    assert rows == [(0, 1, False), (1, None, True), (2, 2, False)]
    seqs = [r["ingest_seq"] for r in more.orderBy("msg_offset").collect()]
    assert seqs == sorted(set(seqs))


def test_streaming_request_counts_equal_batch(spark, scratch):
    log_dir = f"{scratch}/log"
    rows = [(1, "/movies", "GET", 0.1), (2, "/movies", "GET", 0.2), (1, "/movies", "GET", 0.1),
            (3, "/Movies", "GET", 3.0), (4, "/movies/7", "OPTIONS", 12.0)]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, method string, duration_s double")
    df.coalesce(1).write.mode("append").parquet(log_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streamed = live.request_counts(file_stream(spark, log_dir), out, ckpt)
    batch = metrics.request_counts(df)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    df.limit(1).coalesce(1).write.mode("append").parquet(log_dir)
    restarted = live.request_counts(file_stream(spark, log_dir), out, ckpt)
    assert sorted(map(tuple, restarted.collect())) == sorted(map(tuple, batch.collect()))
    hist = live.request_histogram(file_stream(spark, log_dir), f"{scratch}/h", f"{scratch}/hc")
    assert [r["cumulative"] for r in hist.orderBy("le").collect()][-1] == 4


def test_stream_curation_keeps_the_newest_version(spark, scratch):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1, "title": "old"}, {"movie_id": 1, "title": "old"},
                                     {"movie_id": 9, "title": "untouched"}), table)
    topic = f"{scratch}/topic"
    base = '"overview": null, "release_date": "2020-01-01", "popularity": 120.0, "vote_average": 7.0, ' \
           '"vote_count": 5, "genre_ids": []'
    # Topic messages made up for the test, one of them deliberately broken.
    write_messages(spark, topic, [
        msg(0, 10, '{"id": 1, "title": "newest", ' + base + '}'),
        msg(1, 5, '{"id": 1, "title": "late and older", ' + base + '}'),
        msg(2, 6, '{"id": 2, "title": "fresh", ' + base + '}'),
        msg(3, 7, '{"id": 3, "title": null, ' + base + '}'),
        msg(4, 8, '{broken'),
        msg(5, 11, '{"id": 1, "title": "bad date", ' + base.replace("2020-01-01", "2020-1-5") + '}'),
        msg(6, 11, '{"title": "no id", ' + base + '}'),
        msg(7, 11, '{"id": 99999999999, "title": "id too large", ' + base + '}'),
    ], "part1")
    ckpt = f"{scratch}/ckpt"
    result = stream_into_table(topic_stream(spark, folder=topic), table, f"{scratch}/q", ckpt)
    rows = sorted((r["movie_id"], r["title"], r["popularity_tier"]) for r in result.collect())
    assert rows == [(1, "newest", "High"), (2, "fresh", "High"), (9, "untouched", "Medium")]
    again = stream_into_table(topic_stream(spark, folder=topic), table, f"{scratch}/q", ckpt)
    assert sorted((r["movie_id"], r["title"], r["popularity_tier"]) for r in again.collect()) == rows
    assert {r["msg_offset"]: r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()} == {
        4: "invalid_json", 5: "invalid_release_date", 6: "no_id", 7: "id_out_of_range"}
    reports = spark.read.parquet(f"{ckpt}/quality_reports")
    assert reports.where("stage = 'stream'").select("check_name").distinct().count() == 7


def test_curation_parses_each_message_once(spark):
    # Topic messages made up for the test, some of them deliberately odd.
    body = '{"id": %s, "title": "%s", "release_date": "2020-01-01", "vote_count": 7.0, "genre_ids": [1, "x", 2.5]}'
    values = [body % (1, "old"), body % ("1.0", "new"), body % (1.5, "no whole id"), body % ("null", "no id"), None, "{}", "[1]"]
    rows = [msg(i, i, value) for i, value in enumerate(values)] + [msg(1, 1, values[1])]
    topic = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, value string").withColumn("value", F.col("value").cast("binary"))
    latest, aside = latest_versions(topic), set_aside(topic)
    for found in (latest, aside):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        # The other one tells whether the message is an object.
        assert plan.count("from_json(") == 2
    assert [(r["id"], r["title"], r["vote_count"], r["genre_ids"]) for r in latest.collect()] == [(1, "new", 7, None)]
    assert {r["msg_offset"]: r["reason"] for r in aside.collect()} == {2: "no_id", 3: "no_id", 6: "invalid_json"}


def test_continuous_gauges_return_a_current_result(spark, scratch):
    table_dir = f"{scratch}/movies"
    movie_rows(spark, {"rating": 9.0}, {"movie_id": 2, "rating": 5.0}).coalesce(1).write.mode("append").parquet(table_dir)
    result = live.live_gauges(file_stream(spark, table_dir), f"{scratch}/g", f"{scratch}/gc", once=False)
    try:
        assert tuple(result.first()) == (2, 7.0, 1)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_a_batch_run_again_changes_nothing(spark, scratch):
    movies, out = f"{scratch}/movies", f"{scratch}/gauges"
    movie_rows(spark, {"rating": 9.0}).coalesce(1).write.parquet(movies)
    first = live.live_gauges(file_stream(spark, movies), out, f"{scratch}/checkpoint").collect()
    # A new checkpoint numbers its batches from the start, as a retried batch would.
    movie_rows(spark, {"movie_id": 2, "rating": 5.0}).coalesce(1).write.mode("append").parquet(movies)
    second = live.live_gauges(file_stream(spark, movies), out, f"{scratch}/another").collect()
    assert [tuple(r) for r in first] == [(1, 9.0, 1)] and [tuple(r) for r in second] == [(2, 7.0, 1)]


def test_weekly_chart_counts_late_and_resent_lookups_once(spark, scratch):
    def arrive(*rows):
        table = spark.createDataFrame([(q, dt.datetime(2026, *day, 12), f"/movies/{m}", "GET") for q, day, m in rows],
                                      "request_id long, ts timestamp, endpoint string, method string")
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        chart = live.weekly_chart(file_stream(spark, f"{scratch}/log"), movies, f"{scratch}/out", f"{scratch}/ckpt")
        return sorted((r["week"].day, *tuple(r)[1:]) for r in chart.collect())

    movies = movie_rows(spark, {"movie_id": 1}, {"movie_id": 1}, {"movie_id": 2})
    # 5 and 12 January 2026 are Mondays; movie 3 is unknown.
    assert arrive((1, (1, 5), 1), (2, (1, 11), 1), (3, (1, 12), 1), (4, (1, 12), 3), (5, (1, 13), 2)) == [(5, 1, 1, 2, 2), (12, 1, 2, 1, 1)]
    assert arrive((5, (1, 13), 2), (6, (1, 7), 2), (7, (1, 18), 1), (8, (1, 18), 1)) == [(5, 1, 1, 2, 2), (5, 2, 2, 1, 1), (12, 1, 1, 3, 1)]


def test_a_topic_kept_as_a_folder_is_drained_whole(spark, scratch):
    # Topic messages made up for the test.
    for offset in (0, 1):
        write_messages(spark, f"{scratch}/movie_messages.parquet", [msg(offset, offset, '{"id": %d, "title": "a"}' % offset)], "part")
    assert sorted(r["id"] for r in streams.drain_movie_topic(spark, scratch).collect()) == [0, 1]


def test_gauges_read_a_table_kept_as_a_folder(spark, scratch):
    for rating in (9.0, 5.0):
        movie_rows(spark, {"rating": rating}).coalesce(1).write.mode("append").parquet(f"{scratch}/catalog_movies.parquet")
    assert tuple(streams.live_catalog_gauges(spark, scratch).first()) == (2, 7.0, 1)


def log_folder(spark, tables_dir, *rows):
    """A request log kept as a folder, with one file for each row of id, day of January, endpoint and seconds."""
    for request, day, endpoint, seconds in rows:
        spark.createDataFrame([(request, dt.datetime(2026, 1, day, 12), endpoint, "GET", seconds)],
                              "request_id long, ts timestamp, endpoint string, method string, duration_s double"
                              ).coalesce(1).write.mode("append").parquet(f"{tables_dir}/api_requests.parquet")


def test_request_counts_read_a_log_kept_as_a_folder(spark, scratch):
    log_folder(spark, scratch, (1, 5, "/movies", 0.1), (1, 5, "/movies", 0.1), (2, 5, "/movies", 0.1))
    assert [tuple(r) for r in streams.streaming_request_counts(spark, scratch).collect()] == [("/movies", "GET", 2)]


def test_the_request_histogram_reads_a_log_kept_as_a_folder(spark, scratch):
    log_folder(spark, scratch, (1, 5, "/movies", 0.1), (2, 5, "/movies", 3.0))
    assert max(r["cumulative"] for r in streams.streaming_request_histogram(spark, scratch).collect()) == 2


def test_the_weekly_chart_reads_a_log_kept_as_a_folder(spark, scratch):
    movie_rows(spark, {"movie_id": 1}).write.parquet(f"{scratch}/catalog_movies.parquet")
    log_folder(spark, scratch, (1, 5, "/movies/1", 0.1), (2, 6, "/movies/1", 0.1))
    assert [tuple(r)[1:] for r in streams.trending_movies(spark, scratch).collect()] == [(1, 1, 2, 2)]
