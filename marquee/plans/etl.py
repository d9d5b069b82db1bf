"""The daily catalogue run: fetched pages to topic, topic to raw snapshot,
curation behind the quality gate, and a load of new movies. A backfill does the
same for a whole history of runs at once."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import curate, metrics
from marquee.operators.catalog import lower_columns
from marquee.operators.quality import DEFAULT_CHECKS, quality_report
from marquee.plans.curation import run_curation
from marquee.session import list_subdirectories, path_exists, work_path
from marquee.sources import feed, warehouse
from marquee.sources.messages import publish_messages
from marquee.sources.tables import read_table
from marquee.streaming.drain import drain_topic
from marquee.streaming.sources import topic_stream

log = logging.getLogger(__name__)

# A later version of a movie: later fetch, then greater page, then greater position.
FEED_ORDER = ["fetched_at", "page", "position"]
# The same order in the raw snapshot, where messages carry their fetch time.
VERSION_ORDER = ["msg_ts", "ingest_seq"]

LEDGER_COLUMNS = ["run_id", "position", "records", "state", "failed_checks", "loaded"]


def new_run_id() -> str:
    """A name for a run that sorts by time and never comes twice."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%S}-{uuid.uuid4().hex[:8]}"


def daily_run(pages: DataFrame, table: str, workdir: str, run_id: str | None = None) -> DataFrame:
    """One daily run over fetched ``pages``; returns the rows appended to ``table``.

    The pages are written down first, so each is fetched once. Records are
    published to a topic in feed order with their fetch time, which orders the
    versions of a movie. Only this run's records are curated, so a bad record
    stops no later run. Raw checks warn; the curated snapshot is overwritten
    only after the gate passes (a failing gate raises before anything is
    written or loaded). Only ids absent from the table are appended, so a
    rerun after any failure, or on the same pages, appends nothing new. All
    check results, those of a failed gate too, are saved with ``run_id`` for
    :func:`stored_run_counters`; by default each run has a new id.
    """
    spark = pages.sparkSession
    base, run = workdir.rstrip("/"), run_id or new_run_id()
    landed = work_path(spark, "fetched_pages")
    pages.write.parquet(landed)
    pages = spark.read.parquet(landed)
    failed = feed.failed_pages(pages).count()
    if failed:
        log.warning("%d fetched pages yielded no records", failed)
    records = feed.explode_pages(pages).orderBy(*FEED_ORDER)
    published = publish_messages(records, path=f"{base}/topic", event_time="fetched_at")
    first = published.agg(F.min("msg_offset")).first()[0]
    raw = drain_topic(topic_stream(spark, folder=f"{base}/topic"), f"{base}/raw", f"{base}/drain_checkpoint")
    raw = raw.where(F.col("corrupt").isNull() & (F.col("msg_offset") >= F.lit(first)))

    def record(report: list) -> None:
        spark.createDataFrame(
            [(run, r["stage"], r["check_name"], r["status"], r["violations"]) for r in report],
            "run_id string, stage string, check_name string, status string, violations bigint",
        ).write.mode("append").parquet(f"{base}/quality_results")

    curated, _ = run_curation(raw, f"{base}/curated", order_by=VERSION_ORDER, record=record)
    fresh, appended = warehouse.append_new_keys(curate.warehouse_projection(curated, upper_case=False), table)
    log.info("run %s appended %d new movies", run, appended)
    return lower_columns(fresh)


def stored_run_counters(spark: SparkSession, workdir: str) -> DataFrame:
    """Runs and check results by status, counted from the results that daily runs saved in ``workdir``."""
    results = spark.read.parquet(f"{workdir.rstrip('/')}/quality_results")
    check = F.struct("stage", "check_name", "status", "violations")
    return metrics.run_counters(results.groupBy("run_id").agg(F.collect_list(check).alias("checks")))


def load_fetched_pages(spark: SparkSession, tables_dir: str, table: str, workdir: str) -> DataFrame:
    """The daily run over the ``feed_pages`` table; returns the movies added to the warehouse table."""
    return daily_run(read_table(spark, tables_dir, "feed_pages"), table, workdir)


def curated_runs(records: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The curated movies of every run, and one row per run with its check results.

    A run that holds a value curation would stop at has no curated movies and
    no curated checks. ``runs`` lists ``run_id``.
    """
    judged = records.groupBy("run_id").agg(F.count("*").alias("records"), F.count(curate.rejection()).alias("rejected"))
    judged = runs.select("run_id").join(judged, "run_id", "left").fillna(0, ["records", "rejected"])
    sound = judged.where("rejected = 0").select("run_id")
    movies = curate.conform_movies(records.join(sound, "run_id", "left_semi"), carry=["run_id", *FEED_ORDER])
    movies = curate.parse_release_date(curate.filter_valid_movies(movies))
    movies = curate.label_movies(curate.dedup_movies(movies, FEED_ORDER, key=["run_id", "movie_id"]).drop(*FEED_ORDER))
    movies = movies.checkpoint(eager=True)
    reports = quality_report(records, "raw", groups=runs.select("run_id")).unionByName(
        quality_report(movies, "transformed", groups=sound))
    order = F.array_position(F.array(*[F.lit(c.name) for c in DEFAULT_CHECKS]), F.col("check_name"))
    check = F.struct("stage", order.alias("place"), "check_name", "status", "violations")
    checks = reports.groupBy("run_id").agg(F.array_sort(F.collect_list(check)).alias("checks"))
    return movies, judged.join(checks, "run_id")


def backfill(pages: DataFrame, table: str, workdir: str) -> DataFrame:
    """Load a history of daily runs into ``table``, and return its ledger of runs.

    ``pages`` are page rows of many runs. The result is that of one daily run
    after another, in order of their first ``fetched_at`` and then ``run_id``:
    a run that fails a curated check, or holds a value that curation stops at,
    loads nothing, and each movie is loaded by the first sound run that has it,
    unless the table held it before. As runs only ever add new movies, all of
    them are worked out together, in a few Spark jobs for any number of runs.

    ``workdir`` keeps the ledger between calls; runs that it holds are not
    loaded again. New runs are written down with all they will load before the
    table is touched, and a call that finds such a batch unfinished ends it
    first, so that a stop at any point loads nothing twice.

    Returns one row per run ever loaded: ``run_id``, ``position``,
    ``records``, ``state``, ``failed_checks`` and ``loaded``.
    """
    spark = pages.sparkSession
    base = workdir.rstrip("/")
    finish_batches(spark, table, base)
    landed = work_path(spark, "fetched_pages")
    pages.write.parquet(landed)
    pages = spark.read.parquet(landed)
    ledger = read_ledger(spark, base)
    known = 0
    if ledger is not None:
        known = ledger.count()
        pages = pages.join(ledger.select("run_id"), "run_id", "left_anti")
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("began")).checkpoint(eager=True)
    if not runs.isEmpty():
        plan_batch(pages, runs, table, f"{base}/batches/{uuid.uuid4().hex}", known)
        finish_batches(spark, table, base)
    ledger = read_ledger(spark, base)
    if ledger is None:
        return spark.createDataFrame([], "run_id long, position int, records long, state string, failed_checks array<string>, loaded long")
    return ledger.select(*LEDGER_COLUMNS)


def load_recorded_runs(spark: SparkSession, tables_dir: str, table: str, workdir: str) -> DataFrame:
    """The backfill of all runs in the ``feed_responses`` table; returns the ledger."""
    return backfill(feed.replay_responses(read_table(spark, tables_dir, "feed_responses")), table, workdir)


def plan_batch(pages: DataFrame, runs: DataFrame, table: str, batch: str, known: int) -> None:
    """Write what new runs will load, and then their ledger rows, which make the batch valid."""
    spark = pages.sparkSession
    records = feed.explode_pages(pages).checkpoint(eager=True)
    movies, judged = curated_runs(records, runs)
    failed = F.filter("checks", lambda c: (c["stage"] == "transformed") & (c["status"] == "fail"))
    state = F.when((F.col("rejected") > 0) | (F.size(failed) > 0), "failed").otherwise("success")
    # One task numbers the runs: there is one row for each, however many movies they hold.
    order = runs.select("run_id", (F.row_number().over(Window.orderBy("began", "run_id")) + known).alias("position"))
    judged = judged.join(order, "run_id").select(
        "run_id", "position", "records", state.alias("state"), F.transform(failed, lambda c: c["check_name"]).alias("failed_checks"),
        "checks").checkpoint(eager=True)
    warehouse.ensure_table(spark, table)
    present = warehouse.read_warehouse(spark, table).select("movie_id").distinct()
    offered = movies.join(judged.where("state = 'success'").select("run_id", "position"), "run_id").join(present, "movie_id", "left_anti")
    first = offered.groupBy("movie_id").agg(F.min_by(F.struct(*movies.columns), "position").alias("m")).select("m.*")
    first.write.parquet(f"{batch}/movies")
    loaded = spark.read.parquet(f"{batch}/movies").groupBy("run_id").agg(F.count("*").alias("loaded"))
    judged.join(loaded, "run_id", "left").fillna(0, ["loaded"]).write.parquet(f"{batch}/runs")


def finish_batches(spark: SparkSession, table: str, base: str) -> None:
    """Append what planned batches have yet to load, and mark them as done."""
    for name in list_subdirectories(spark, f"{base}/batches"):
        batch = f"{base}/batches/{name}"
        if path_exists(spark, f"{batch}/runs/_SUCCESS") and not path_exists(spark, f"{batch}/loaded/_SUCCESS"):
            movies = curate.warehouse_projection(spark.read.parquet(f"{batch}/movies"), upper_case=False)
            _, appended = warehouse.append_new_keys(movies, table)
            spark.createDataFrame([(appended,)], "appended long").write.mode("overwrite").parquet(f"{batch}/loaded")


def read_ledger(spark: SparkSession, workdir: str) -> DataFrame | None:
    """One row per backfilled run, with its check results in ``checks``; None before the first."""
    base = f"{workdir.rstrip('/')}/batches"
    done = [f"{base}/{name}/runs" for name in list_subdirectories(spark, base) if path_exists(spark, f"{base}/{name}/loaded/_SUCCESS")]
    return spark.read.parquet(*done) if done else None
