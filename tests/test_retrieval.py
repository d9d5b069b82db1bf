"""Encoder, documents, nearest neighbours, chat history and prompts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from marquee.operators import approx_neighbours, conversation, documents, neighbours, prompts
from marquee.functions.text import float_text
from tests.rows import movie_rows, new_table

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def brute_force_embedding(text):
    counts = np.zeros(64)
    for tok in TOKEN.findall(text.lower()):
        counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 64] += 1
    norm = np.sqrt((counts ** 2).sum())
    return (counts / norm if norm else counts).astype(np.float32)


def test_encoder_matches_a_python_brute_force(spark):
    texts = ["Harbor Lights", "harbor LIGHTS!", "", "   ", "Ünïcode café 42 日本語 ☃", "a-b_c d'e", "x" * 5000]
    df = documents.embed_text(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    for row in df.collect():
        assert np.allclose(np.array(row["embedding"]), brute_force_embedding(row["text"]), atol=1e-7)


def test_float_text(spark):
    values = [8.5, 50.0, 8.2, 0.0005, 12345678.0, 1e-7, 0.0, -1.25, 1.5e10, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(float_text(F.col("v")).alias("t"))
    assert [r["t"] for r in df.collect()] == ["8.5", "50.0", "8.2", "0.0005", "12345678.0", "0.0000001",
                                              "0.0", "-1.25", "15000000000.0", None]


def test_document_text(spark):
    docs = documents.movie_documents(movie_rows(spark, {}, {}, {"movie_id": 2, "overview": ""})).collect()
    by_id = {r["movie_id"]: r for r in docs}
    assert len(docs) == 2
    assert by_id[1]["content"] == (
        "Title: Harbor Lights\nOverview: A pilot comes home.\nRelease Date: 2020-02-29\n"
        "Rating: 8.5/10 (Excellent)\nPopularity: 50.0 (Medium)"
    )
    assert "Overview: No overview available" in by_id[2]["content"]
    assert by_id[1]["metadata"]["release_date"] == "2020-02-29"


def brute_force_knn(q, d, ids, contents, k):
    dist = np.round(((q[:, None, :].astype(np.float64) - d[None, :, :].astype(np.float64)) ** 2).sum(-1), 6)
    out = []
    for i in range(len(q)):
        order = sorted(range(len(d)), key=lambda j: (dist[i, j], ids[j], contents[j]))[:k]
        out.append([(ids[j], dist[i, j]) for j in order])
    return out


def vector_frames(spark, n_queries=40, n_docs=300, seed=3):
    rng = np.random.default_rng(seed)
    raw = rng.integers(0, 3, size=(n_docs, 8)).astype(np.float32)
    docs = [(int(i % 250), f"doc {i}", [float(x) for x in raw[i]]) for i in range(n_docs)]
    q = rng.integers(0, 3, size=(n_queries, 8)).astype(np.float32)
    queries = [(1, i, [float(x) for x in q[i]]) for i in range(n_queries)]
    qdf = spark.createDataFrame(queries, "conv_id long, turn int, embedding array<float>")
    ddf = spark.createDataFrame(docs, "movie_id int, content string, embedding array<float>")
    return q, raw, docs, qdf, ddf


def test_exact_knn_matches_brute_force_across_blocks(spark):
    q, d, docs, qdf, ddf = vector_frames(spark)
    cand = neighbours.knn_candidates(qdf, ["conv_id", "turn"], ddf, k=5, queries_per_block=7, documents_per_block=37)
    got = neighbours.rank_neighbours(cand, ["conv_id", "turn"], 5).collect()
    want = brute_force_knn(q, d, [x[0] for x in docs], [x[1] for x in docs], 5)
    by_turn = {}
    for r in got:
        by_turn.setdefault(r["turn"], []).append((r["rank"], r["movie_id"], r["distance"]))
    for t, rows in by_turn.items():
        assert [(m, pytest.approx(dd)) for _, m, dd in sorted(rows)] == want[t]


def test_search_blocks_follow_the_work_and_copy_few_rows():
    def blocks(n_queries, n_docs, most=262_144):
        sizes = neighbours.block_sizes(n_queries, n_docs, most, most)
        assert 1 <= min(sizes) and max(sizes) <= most
        return tuple(neighbours.block_count(n, size) for n, size in zip((n_queries, n_docs), sizes))

    assert blocks(0, 0) == blocks(0, 9) == blocks(9, 0) == blocks(1000, 60_000) == (1, 1)
    for n_queries, n_docs in ((100_000, 100_000), (150_000, 800_000), (800_000, 150_000)):
        q_blocks, d_blocks = blocks(n_queries, n_docs)
        assert q_blocks * d_blocks >= 32
        assert q_blocks * n_docs + d_blocks * n_queries < min(n_docs + 32 * n_queries, n_queries + 32 * n_docs)
    assert blocks(3_000_000, 9_000_000) == (12, 35)


def test_a_search_without_queries_or_documents_finds_nothing(spark):
    _, _, _, qdf, ddf = vector_frames(spark, 3, 9)
    for queries, docs in ((qdf.limit(0), ddf), (qdf, ddf.limit(0))):
        assert not neighbours.exact_knn(queries, ["conv_id", "turn"], docs).collect()


def test_only_the_best_of_all_blocks_become_candidates(spark):
    _, _, _, qdf, ddf = vector_frames(spark)
    unique = ddf.withColumn("movie_id", F.regexp_extract("content", r"\d+", 0).cast("int"))
    cand = neighbours.knn_candidates(qdf, ["conv_id", "turn"], unique, k=5, queries_per_block=7, documents_per_block=37)
    assert {r["count"] for r in cand.groupBy("turn").count().collect()} == {5}


def test_nearest_keeps_ties_over_all_chunks(monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_CHUNK", 3)
    monkeypatch.setattr(neighbours, "DOCUMENT_CHUNK", 4)
    monkeypatch.setattr(neighbours, "PAIR_CHUNK", 5)
    rng = np.random.default_rng(1)
    docs, ids = rng.integers(0, 2, (50, 4)).astype(np.float32), rng.integers(0, 9, 50)
    queries = rng.integers(0, 2, (10, 4)).astype(np.float32)
    for k in (1, 5, 60):
        row, doc, distance = neighbours.nearest(queries, docs, ids, k)
        for i, q in enumerate(queries):
            ranks = list(zip(((docs - q) ** 2).sum(1), ids))
            last = sorted(ranks)[:k][-1]
            assert sorted(doc[row == i]) == [j for j in range(50) if ranks[j] <= last]
            assert list(zip(distance[row == i], ids[doc[row == i]])) == sorted(r for r in ranks if r <= last)


def test_the_cells_a_query_probes_do_not_grow_with_the_documents():
    assert approx_neighbours.cell_count(10 ** 6) == approx_neighbours.cell_count(10 ** 8)


def test_fewer_documents_than_k(spark):
    _, _, _, qdf, ddf = vector_frames(spark, n_queries=3, n_docs=2)
    got = neighbours.exact_knn(qdf, ["conv_id", "turn"], ddf, k=5).collect()
    assert len(got) == 6 and {r["rank"] for r in got} == {1, 2}


def test_approximate_knn_returns_k_rows_with_exact_distances(spark):
    q, d, docs, qdf, ddf = vector_frames(spark)
    got = approx_neighbours.approx_knn(qdf, ["conv_id", "turn"], ddf, k=5, queries_per_block=7,
                                       documents_per_block=11).collect()
    vectors = {(m, c): np.array(e, dtype=np.float64) for m, c, e in docs}
    counts = {}
    for r in got:
        counts[r["turn"]] = counts.get(r["turn"], 0) + 1
        true = round(float(((q[r["turn"]].astype(np.float64) - vectors[(r["movie_id"], r["content"])]) ** 2).sum()), 6)
        assert r["distance"] == pytest.approx(true, rel=1e-6)
    assert set(counts.values()) == {5} and len(counts) == len(q)


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")


def test_chat_history_resets_and_unanswered_questions(spark):
    # A made-up conversation for the test.
    rows = [
        (1, 0, "system", "be helpful"),
        (1, 1, "user", "first?"), (1, 2, "assistant", "one"),
        (1, 3, "user", "unanswered?"),
        (1, 4, "user", "second?"), (1, 5, "assistant", "two"),
        (1, 6, "user", "RESET"),
        (1, 7, "user", " reset "), (1, 8, "assistant", "ok"),
        (1, 9, "user", None),
        (1, 10, "user", "reset please"),
        (1, 10, "user", "reset please"),
    ]
    got = {r["turn"]: (r["history"], r["pairs"]) for r in conversation.chat_history(turns(spark, rows)).collect()}
    assert got[1] == ("", 0)
    assert got[3] == ("Human: first?\nAssistant: one", 1)
    assert got[4] == ("Human: first?\nAssistant: one", 1)
    assert got[7] == ("", 0)
    assert got[10] == ("Human:  reset \nAssistant: ok", 1)
    assert set(got) == {1, 3, 4, 7, 10}


def test_answer_prompt_slots_appear_once_in_order(spark):
    hist = spark.createDataFrame([(1, 1, "Which?", "Human: a\nAssistant: b")],
                                 "conv_id long, turn int, question string, history string")
    src = spark.createDataFrame([(1, 1, 2, "DOC-B"), (1, 1, 1, "DOC-A")],
                                "conv_id long, turn int, rank int, content string")
    row = prompts.answer_prompts(hist, src).first()
    p = row["prompt"]
    assert row["sources"] == 2
    assert p.count("DOC-A\n\nDOC-B") == 1
    assert p.index("DOC-A") < p.index("Human: a\nAssistant: b") < p.index("Which?")
    for label in ("Excellent", "Good", "Average", "Poor"):
        assert label in p


def test_encoder_lower_cases_final_sigma_like_unicode(spark):
    # Greek text made up for the test: a word-final capital sigma lower-cases to the final form.
    df = documents.embed_text(spark.createDataFrame([("ΦΎΛΑΚΑΣ",), ("φύλακας",)], "text string"), "text")
    first, second = [r["embedding"] for r in df.collect()]
    assert first == second


def test_titles_in_texts_equal_a_search_of_all_pairs(spark):
    from marquee.operators.titles import longest_title, titles_in_texts

    titles = ["the sea", "sea", "a", "é", "of", "100%", "the  sea", "sea of trees", "", None, "zebra", "trees at", "ends", "sends"]
    texts = ["is the sea of trees at ends?", "A", "cliché", "sends", "100% _sea", None, "", "b", "the  sea and sea of trees"]
    found = titles_in_texts(spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame([(t,) for t in texts], "text string"))
    wanted = {(text, title) for text in texts if text for title in titles if title and title in text}
    assert {tuple(r) for r in found.collect()} == wanted and found.count() == len(wanted)
    best = {r["text"]: r["title"] for r in longest_title(found).collect()}
    assert best == {text: min((t for x, t in wanted if x == text), key=lambda t: (-len(t), text.index(t))) for text, _ in wanted}


def test_titles_are_found_in_any_pair_of_blocks_by_shuffling_each_table_once(spark):
    from marquee.operators.titles import titles_in_texts

    rng = random.Random(3)
    words = ["the ", "sea", " of", "é", "日本", "a", "100%", " "]
    titles = sorted({"".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(80)})
    texts = sorted({"".join(rng.choices(words, k=12)) for _ in range(120)})
    tables = [spark.createDataFrame([(v,) for v in values], f"{name} string") for name, values in (("title", titles), ("text", texts))]
    found = titles_in_texts(*tables, titles_per_block=30, characters_per_block=900)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, found.collect())) == sorted((text, title) for text in texts for title in titles if title in text)
    assert not titles_in_texts(tables[0].limit(0), tables[1]).collect() and not titles_in_texts(tables[0], tables[1].limit(0)).collect()


def test_retrieval_is_measured_by_the_titles_that_questions_name(spark):
    from marquee.plans.retrieval import named_title_ranks, retrieval_quality

    # Chat questions made up for the test.
    questions = spark.createDataFrame([(1, 0, "When was HARBOR lights made?"), (1, 2, "Anything good?"), (2, 0, "harbor or Dunes"), (3, 1, "Dunes!")],
                                      "conv_id long, turn int, question string")
    movies = movie_rows(spark, {"title": " Harbor Lights "}, {"title": " Harbor Lights "}, {"movie_id": 2, "title": "harbor lights"},
                        {"movie_id": 3, "title": "Dunes"}, {"movie_id": 4, "title": "  "})
    sources = spark.createDataFrame([(1, 0, 1, "Dunes"), (1, 0, 3, "Harbor Lights"), (1, 0, 2, "harbor lights "), (2, 0, 1, "Harbor Lights"), (3, 1, 1, "Dunes")],
                                    "conv_id long, turn int, rank int, title string")
    ranks = named_title_ranks(questions, sources, movies)
    assert sorted(map(tuple, ranks.collect())) == [(1, 0, "harbor lights", 2, 2), (2, 0, "dunes", 1, None), (3, 1, "dunes", 1, 1)]
    assert [round(v, 6) for v in retrieval_quality(ranks).first()] == [3, round(2 / 3, 6), 0.5]


def test_a_refresh_encodes_only_new_texts(spark, scratch):
    import os

    import pandas as pd

    from marquee.plans.retrieval import movie_vectors, refresh_vectors

    def encoder(texts):
        with open(f"{scratch}/encoded-{os.getpid()}", "a", encoding="utf-8") as seen:
            seen.write("x" * len(texts))
        return pd.Series([[float(len(t))] for t in texts])

    def encoded():
        return sum(os.path.getsize(f"{scratch}/{name}") for name in os.listdir(scratch))

    def rows(table):
        return {(r["movie_id"], r["metadata"]["title"], r["reused"]) for r in table.collect()}

    table = new_table()
    first = movie_rows(spark, {"movie_id": 1}, {"movie_id": 2}, {"movie_id": 3, "title": "gone soon"})
    refresh_vectors(first, table, encoder, "lengths")
    assert encoded() == 2  # movies 1 and 2 have the same text
    later = movie_rows(spark, {"movie_id": 2}, {"movie_id": 4, "title": "new"})
    assert rows(refresh_vectors(later, table, encoder, "lengths")) == {(2, "Harbor Lights", True), (4, "new", False)} and encoded() == 3
    assert rows(refresh_vectors(later, table, encoder, "lengths")) == {(2, "Harbor Lights", True), (4, "new", True)} and encoded() == 3
    anew = refresh_vectors(later, table)
    assert {r["reused"] for r in anew.collect()} == {False}
    assert sorted(map(str, anew.drop("reused").collect())) == sorted(map(str, movie_vectors(later).collect()))


def test_titles_standing_in_answers_equal_a_check_of_every_place(spark):
    from marquee.operators.titles import titles_standing_in_texts

    rng = random.Random(5)
    titles = ["sea", "the sea", "sea of", "of", "a", "é", "100%", "7", "sea sea", "?!", "the", "of a 7"]
    texts = [rng.choice(["", " "]).join(rng.choices(["sea", "the ", " of ", "a", "é", "100%", "7", "?!", " ", "b", "٣", "_"], k=14)) for _ in range(150)]
    texts = sorted(set(texts)) + [None, ""]
    wanted = set()
    for text in filter(None, texts):
        places = [(i, i + len(t), t) for t in titles for i in range(len(text)) if text.startswith(t, i)
                  and not (i and text[i - 1].isalnum()) and not text[i + len(t) : i + len(t) + 1].isalnum()]
        wanted |= {(text, t) for i, j, t in places if not any(a <= i and j <= b and b - a > j - i for a, b, _ in places)}
    found = titles_standing_in_texts(spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 100


def test_answers_are_held_against_their_sources(spark):
    from marquee.operators.conversation import answers
    from marquee.plans.retrieval import answer_title_ranks, share_outside_sources

    # A chat made up for the test.
    turns = [(1, 0, "user", "Any good film?"), (1, 1, "assistant", "HARBOR LIGHTS, or Dunes."), (1, 1, "assistant", "HARBOR LIGHTS, or Dunes."),
             (1, 2, "user", "reset"), (1, 3, "assistant", "Dunes"), (2, 0, "user", "And now?"), (2, 1, "assistant", "No idea, sanddunes"),
             (3, 0, "user", "Hello?"), (3, 1, "assistant", None), (4, 0, "user", "Which?"), (4, 1, "assistant", "Dunes")]
    given = answers(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    movies = movie_rows(spark, {"title": " Harbor Lights "}, {"title": " Harbor Lights "}, {"movie_id": 2, "title": "harbor lights"}, {"movie_id": 3, "title": "Dunes"})
    sources = spark.createDataFrame([(1, 0, 1, "Other"), (1, 0, 2, "Harbor Lights"), (4, 0, 4, "dunes")], "conv_id long, turn int, rank int, title string")
    ranks = answer_title_ranks(given, sources, movies)
    assert sorted(map(tuple, ranks.collect())) == [(1, 0, "dunes", 1, None), (1, 0, "harbor lights", 2, 2), (4, 0, "dunes", 1, 4)]
    assert [round(v, 6) for v in share_outside_sources(given, ranks).first()] == [3, 2, round(1 / 3, 6)]


def test_latent_encoder_keeps_the_strongest_directions(spark):
    from marquee.operators.latent import SLOTS, fit_latent_encoder, unit_rows, word_slots

    rng = random.Random(2)
    themes = [["sea", "boat", "wave"], ["gun", "horse", "dust"], ["moon", "ship", "alien", "star"]]
    texts = [" ".join(["film", *rng.choices(rng.choice(themes), k=4), rng.choice("abcdefgh")]) for _ in range(300)]
    table = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",), ("?!",)], "text string").repartition(5)
    encoder = fit_latent_encoder(table, "text", dims=4, rounds=8)
    held = np.zeros((len(texts), SLOTS))
    for row, text in zip(held, texts):
        row[word_slots(text)] = 1
    used = np.flatnonzero(held.any(0))
    weights = np.log(len(texts) / held[:, used].sum(0))
    axes = np.linalg.svd(unit_rows(held[:, used] * weights), full_matrices=False)[2][:4]
    expected = unit_rows(held[:, used] * weights @ axes.T)
    coded = {r["text"]: r["vector"] for r in documents.embed_text(table, "text", "vector", encoder=encoder).collect()}
    found = np.array([coded[t] for t in texts])
    assert np.allclose(found @ found.T, expected @ expected.T, atol=1e-3)
    assert coded[None] == coded[""] == coded["?!"] == [0.0] * 4
    assert not fit_latent_encoder(table.limit(0), "text", dims=4).axes.any()


def test_latent_encoder_retrieves_named_titles_better_than_the_lexical_one(spark, tables):
    from marquee.operators.latent import fit_latent_encoder
    from marquee.operators.retrieve import retrieve
    from marquee.plans import retrieval

    movies, questions = retrieval.catalog_movies(spark, tables), conversation.questions(retrieval.chat_turns(spark, tables))
    docs = documents.movie_documents(movies)
    found = []
    for encoder in (None, fit_latent_encoder(docs, "content")):
        sources = retrieve(questions, documents.embed_text(docs, "content", encoder=encoder), encoder=encoder)
        found.append(retrieval.retrieval_quality(retrieval.named_title_ranks(questions, sources, movies)).first())
    assert found[1]["found"] > 2 * found[0]["found"] and found[1]["mean_reciprocal_rank"] > 2 * found[0]["mean_reciprocal_rank"]
