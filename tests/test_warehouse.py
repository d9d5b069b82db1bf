"""Warehouse table loads: append, skip-existing, atomic merge; vector table reuse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans.retrieval import build_vectors, load_or_build
from marquee.sources import warehouse
from marquee.sources.vectors import EncoderMismatchError
from tests.rows import movie_rows, new_table


def ids(df):
    return sorted(r["movie_id"] for r in df.collect())


def test_ensure_keeps_existing_rows(spark):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {}), table)
    warehouse.ensure_table(spark, table)
    assert warehouse.read_warehouse(spark, table).count() == 1


def test_append_never_merges(spark):
    table = new_table()
    batch = movie_rows(spark, {"movie_id": 1}, {"movie_id": 2}).toDF(
        *[c.upper() for c in movie_rows(spark, {}).columns])
    assert warehouse.append_rows(batch, table) == 2
    assert warehouse.append_rows(batch, table) == 2
    assert ids(warehouse.read_warehouse(spark, table)) == [1, 1, 2, 2]


def test_skip_existing_appends_only_new_ids(spark):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1, "title": "old"}), table)
    batch = movie_rows(spark, {"movie_id": 1, "title": "new"}, {"movie_id": 2})
    fresh, n = warehouse.append_new_keys(batch, table)
    assert n == 1 and ids(fresh) == [2]
    again, n2 = warehouse.append_new_keys(batch, table)
    assert n2 == 0 and again.count() == 0
    titles = {r["movie_id"]: r["title"] for r in warehouse.read_warehouse(spark, table).collect()}
    assert titles == {1: "old", 2: "Harbor Lights"}


def test_upsert_replaces_batch_ids_and_keeps_the_rest(spark):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1, "title": "old"}, {"movie_id": 1, "title": "old2"},
                                     {"movie_id": 3}, {"movie_id": 3}), table)
    batch = movie_rows(spark, {"movie_id": 1, "title": "new"}, {"movie_id": 2, "title": "added"})
    after = warehouse.upsert_rows(batch, table)
    rows = sorted((r["movie_id"], r["title"]) for r in after.collect())
    assert rows == [(1, "new"), (2, "added"), (3, "Harbor Lights"), (3, "Harbor Lights")]
    again = warehouse.upsert_rows(batch, table)
    assert sorted((r["movie_id"], r["title"]) for r in again.collect()) == rows


def test_failed_merge_keeps_the_old_table(spark):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {}), table)
    bad = movie_rows(spark, {"movie_id": 5}).withColumn("movie_id", F.lit("not a number"))
    with pytest.raises(Exception):
        warehouse.upsert_rows(bad, table)
    assert ids(warehouse.read_warehouse(spark, table)) == [1]


def test_vector_table_reuse_and_encoder_check(spark, scratch):
    path = f"{scratch}/vectors"
    built = load_or_build(movie_rows(spark, {}), path)
    assert built.count() == 1 and built.first()["encoder"]
    reused = load_or_build(movie_rows(spark, {}, {"movie_id": 2}), path)
    assert reused.count() == 1
    with pytest.raises(EncoderMismatchError):
        load_or_build(movie_rows(spark, {}), path, encoder="another-encoder")
    rebuilt = build_vectors(movie_rows(spark, {"movie_id": 5}), path)
    assert ids(rebuilt) == [5]


def test_jdbc_table_read_in_slices(spark):
    # An in-process, in-memory Derby database holding made-up rows.
    url = "jdbc:derby:memory:marquee_movies;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = movie_rows(spark, *[{"movie_id": i, "title": f"t{i}"} for i in range(1, 21)])
    rows.select("movie_id", "title", "rating").write.jdbc(url, "MOVIES", mode="overwrite", properties=props)
    sliced = warehouse.read_jdbc_table(spark, url, "MOVIES", props, partition_column="movie_id",
                                       lower=1, upper=21, partitions=4)
    assert sliced.rdd.getNumPartitions() == 4
    assert sorted(r["movie_id"] for r in sliced.collect()) == list(range(1, 21))


def test_merges_leave_rows_read_before_as_they_were(spark):
    table = new_table()
    warehouse.append_rows(movie_rows(spark, {"movie_id": 1, "title": "old"}), table)
    before = spark.table(table)
    warehouse.upsert_rows(movie_rows(spark, {"movie_id": 1, "title": "new"}), table)
    assert warehouse.append_rows(movie_rows(spark, {"movie_id": 2}), table) == 1
    warehouse.upsert_rows(movie_rows(spark, {"movie_id": 3}), table)
    assert [r["title"] for r in before.collect()] == ["old"]
    assert spark.sql(f"select movie_id, title from {table} order by 1").collect() == [
        (1, "new"), (2, "Harbor Lights"), (3, "Harbor Lights")]
