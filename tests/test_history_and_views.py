"""Movie histories, shared viewers, reconciliation and genres on small made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.operators.clicks import search_clicks, search_quality
from marquee.operators.history import valid_at, version_history
from marquee.operators.reconcile import reconcile
from marquee.operators.views import also_viewed, shared_viewers
from marquee.plans.loads import replace_genres
from marquee.sources import warehouse
from tests.rows import movie_rows, new_table


def test_versions_neither_overlap_nor_leave_gaps(spark):
    rng = random.Random(3)
    rows = []
    for offset in range(900):  # one movie has two thirds of all records
        movie, minute = rng.choice([1, 1, 2, 3, 1, 1]), rng.randrange(300)
        rows.append((movie, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute), offset % 3, offset, rng.choice("aab"), rng.choice([None, None, "x"])))
    wanted = []
    for movie in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == movie), key=lambda r: r[1:4])
        runs = [list(run) for _, run in itertools.groupby(mine, key=lambda r: r[4:])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        wanted += [(movie, i + 1, run[0][1], end, *run[0][4:], len(run)) for i, (run, end) in enumerate(zip(runs, ends))]
    for partitions in (1, 5):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "movie_id int, ts timestamp, part_no int, place int, title string, overview string")
        history = version_history(table.repartition(partitions), ["ts", "part_no", "place"], values=["title", "overview"])
        assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == wanted
    moment = dt.datetime(2026, 1, 1, 2, 30, 30)
    held = {r["movie_id"]: r["version"] for r in valid_at(history, F.lit(moment)).collect()}
    assert held == {m: max(w[1] for w in wanted if w[0] == m and w[2] <= moment) for m in (1, 2, 3)}
    assert version_history(table.limit(0), ["ts"], values=["title"]).count() == 0


def shared_most(views):
    """What ``also_viewed`` should return, by comparing every movie with every other."""
    clients = defaultdict(set)
    for client, movie in views:
        if client and movie is not None:
            clients[movie].add(client)
    wanted = []
    for movie, mine in clients.items():
        others = []
        for other, theirs in clients.items():
            shared = len(mine & theirs)
            if other != movie and shared >= 2:
                others.append((-round(shared / math.sqrt(len(mine) * len(theirs)), 6), -shared, other))
        wanted += [(movie, rank + 1, o, -s, -score) for rank, (score, s, o) in enumerate(sorted(others)[:5])]
    return sorted(wanted)


def test_also_viewed_movies_with_a_very_active_client(spark):
    rng = random.Random(6)
    views = [(f"c{rng.randrange(12)}", rng.randrange(25)) for _ in range(150)] + [("busy", m) for m in range(25)]
    views += [(None, 1), (None, 2), ("c1", None)] + views[:20]
    table = spark.createDataFrame(views, "client string, movie_id int")
    for block_movies in (4, 1000):
        assert sorted(map(tuple, also_viewed(table, block_movies=block_movies).collect())) == shared_most(views)


def test_also_viewed_movies_of_few_clients(spark):
    rng = random.Random(8)
    views = [(f"c{c}", m) for m in range(120) for c in rng.sample(range(5), rng.choice([1, 2, 2, 3, 4]))]
    found = also_viewed(spark.createDataFrame(views, "client string, movie_id int"))
    assert sorted(map(tuple, found.collect())) == shared_most(views)


def test_pairs_of_movies_are_spread_over_more_tasks_as_they_grow(spark):
    for movies in (40, 160):
        views = spark.range(movies).selectExpr("explode(array('a', 'b')) client", "cast(id as int) movie_id")
        pairs = shared_viewers(views, block_movies=10, task_pairs=500)
        held = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == movies * (movies - 1) // 2 and max(held) <= 500


def test_every_kind_of_difference_is_named(spark):
    nan = float("nan")
    latest = movie_rows(spark, {"movie_id": 1, "overview": None, "rating": nan}, {"movie_id": 2, "title": "new", "rating_count": 5},
                        {"movie_id": 3}, {"movie_id": 4}, {"movie_id": 6, "title": "a", "overview": "b"})
    table = movie_rows(spark, {"movie_id": 1, "overview": None, "rating": nan}, {"movie_id": 2, "title": "old"}, {"movie_id": 2, "title": "older"},
                       {"movie_id": 3}, {"movie_id": 3}, {"movie_id": 5}, {"movie_id": 6, "title": "a"}, {"movie_id": 6, "overview": "b"})
    found = {r["movie_id"]: (r["issue"], r["warehouse_rows"], r["changed"]) for r in reconcile(latest, table).collect()}
    assert found == {2: ("stale", 2, ["title", "rating_count"]), 3: ("duplicated", 2, None), 4: ("missing", 0, None),
                     5: ("unlanded", 1, None), 6: ("stale", 2, [])}
    name = new_table()
    warehouse.append_rows(table, name)
    assert [tuple(r)[:2] for r in reconcile(latest, warehouse.upsert_rows(latest, name)).collect()] == [(5, "unlanded")]


def test_genres_of_a_batch_are_replaced(spark):
    def batch(*rows):
        return spark.createDataFrame(rows, "movie_id int, genre_ids array<long>")

    def rows(table):
        return sorted(map(tuple, table.collect()))

    name = new_table()
    assert rows(replace_genres(batch((1, [5, 6, 5]), (2, [7, None]), (3, None), (4, [8])), name)) == [(1, 5), (1, 6), (2, 7), (4, 8)]
    change = batch((1, [6, 9]), (2, []), (4, None))
    assert rows(replace_genres(change, name)) == [(1, 6), (1, 9)]
    assert rows(replace_genres(change, name)) == [(1, 6), (1, 9)]
    broken = change.withColumn("genre_ids", F.array(F.raise_error(F.lit("stopped")).cast("long")))
    try:
        replace_genres(broken, name)
    except Exception as error:
        assert "stopped" in str(error)
    assert rows(spark.table(name)) == [(1, 6), (1, 9)]


def test_search_clicks_with_a_very_active_client(spark):
    rng = random.Random(8)
    matches = [("sea", m, r) for r, m in enumerate([4, 7, 4, 9, 2, 5], 1)] + [("sun", m, r) for r, m in enumerate([1, 4], 1)]
    log = []
    for request in range(400):  # one client sends most requests, and many at the same moment
        client, ts = rng.choice(["busy"] * 6 + ["a", "b", "c", None]), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(90))
        search = (rng.choice(["sea", "sun", "none"]), rng.choice([1, 3, 50])) if rng.random() < 0.15 else None
        log.append((client, ts, request, search, rng.choice([1, 2, 4, 5, 7, 9, 2**40, None])))
    opened, last = defaultdict(list), {}
    for client, ts, request, search, movie in sorted((r for r in log if r[0]), key=lambda r: r[:3]):
        if search:
            last[client] = request
            opened[request] = []
        elif client in last:
            opened[last[client]].append(movie)
    wanted = []
    for _, _, request, search, _ in log:
        if request in opened:
            listed = [(m, r) for t, m, r in matches if t == search[0] and r <= search[1]]
            hits = [m for m in opened[request] if m in dict(listed)]
            first = hits[0] if hits else None
            wanted.append((request, search[0], len(listed), len(set(hits)), first, min((r for m, r in listed if m == first), default=None)))
    searches = spark.createDataFrame([(c, t, q, *s) for c, t, q, s, _ in log if s], "client string, ts timestamp, request_id long, term string, limit int")
    lookups = spark.createDataFrame([(c, t, q, m) for c, t, q, s, m in log if not s], "client string, ts timestamp, request_id long, movie_id long")
    results = spark.createDataFrame(matches, "term string, movie_id int, rank int")
    found = search_clicks(searches, lookups, results)
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and sum(w[3] for w in wanted) > 20
    sea = [w for w in wanted if w[1] == "sea"]
    report = {r["term"]: r for r in search_quality(found).collect()}["sea"]
    assert report["searches"] == len(sea) and math.isclose(report["clicked"], sum(w[3] > 0 for w in sea) / len(sea))
    assert math.isclose(report["mean_reciprocal_rank"], sum(1 / w[5] for w in sea if w[5]) / len(sea))
    assert {r["clicks"] for r in search_clicks(searches, lookups.limit(0), results).collect()} == {0}
    assert search_clicks(searches.limit(0), lookups, results).count() == 0
