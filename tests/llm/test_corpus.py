"""Corpus operators on small made-up rows, held against plain Python, and on odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (
    exact_dedup,
    minhash_dedup,
    mixing,
    piece_encoding,
    quality,
    repeated_spans,
    sharding,
    token_counts,
    toxicity,
    vector_dedup,
)
from marquee.llm.labelled import held_out

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty", "knoll", "lagoon"]


def made_up_rows() -> list[tuple]:
    """Sixty invented texts with copies, a near copy, blanks, odd letters, a long text, null and empty ones."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 90))) for _ in range(48)]
    texts += [texts[0], texts[0].replace(" ", " \t\n"), texts[1] + " jetty", None, None, "", "   ", "é中😀 ▁ <|endoftext|>",
              "one", " ".join(rng.choices(WORDS, k=9000)), texts[2][:250] + "#" + texts[3][-260:], "\x00\x1c a  b"]
    sources = ["b", "a", None, "c"]
    return [(i, t, "en", sources[i % 4], None, 7, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mixing_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert len(rows) == 60 and mixing.mix_sources(empty).count() == 0
    assert sorted(rows) == sorted(mixing.mix_sources(docs, block_words=16).collect())
    total = sum(r["size"] for r in rows)
    assert {r["doc_id"]: r["size"] for r in rows} == {
        r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in made_up_rows()}
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        taken = sum(r["taken"] for r in rows if r["source"] == source)
        assert abs(taken - target) <= 32
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_every_one_of_many_sources_meets_its_target(spark):
    rows = spark.range(12_000).selectExpr("id as doc_id", "repeat('word ', 100) as text", "concat('s', lpad(id % 300, 3, '0')) as source")

    def met(**options):
        mixed = mixing.mix_sources(rows, shard_rows=400, **options).groupBy("source", "target").agg(F.sum("taken").alias("taken"))
        return {r["source"]: (r["taken"] / r["target"], r["target"]) for r in mixed.collect()}

    # Sources of 4000 words miss by a few blocks, so closeness is measured with small ones.
    fine = [share for share, _ in met(block_words=32).values()]
    assert len(fine) == 300 and 0.93 < min(fine) and max(fine) < 1.07
    found = met()
    early, late = (np.mean([found[f"s{i:03d}"][0] for i in part]) for part in (range(150), range(150, 300)))
    assert early == pytest.approx(1, abs=0.01) and late == pytest.approx(1, abs=0.01)
    weights = {source: target for source, (_, target) in found.items()}
    assert weights["s000"] == 8000 and weights["s002"] == pytest.approx(2 * weights["s001"])


def test_columns_of_any_name_pass_through(spark, docs, tables):
    names = ["label", "quality_score", "mix_id", "mix_copies", "turn", "encoded_text", "doc"]
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for result in (quality.good_documents(wide, labels), mixing.mixed_documents(wide),
                   piece_encoding.encode_texts(wide, piece_encoding.default_model())):
        assert result.columns[: len(wide.columns)] == wide.columns
        assert {tuple(r) for r in result.select(names).collect()} <= {tuple(names)}


def test_highest_quotients(spark):
    wishes = {"a": 5.3, "b": 3.1, "c": 1.4, "d": 0.2}
    got = mixing.block_quotas(spark.createDataFrame([(0, s, w) for s, w in wishes.items()], "shard long, source string, wish double"))
    seats = dict.fromkeys(wishes, 0)
    for _ in range(round(sum(wishes.values()))):
        seats[max(wishes, key=lambda s: wishes[s] / (2 * seats[s] + 1))] += 1
    assert {r["source"]: r["quota"] for r in got.collect()} == seats


def test_exact_duplicates(docs, empty):
    even = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in made_up_rows()}
    for row in exact_dedup.duplicate_texts(docs, digest_all=True).collect():
        same = [i for i, t in even.items() if t == even[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), min(same) == row["doc_id"])
        assert bytes(row["digest"]) == hashlib.sha256(even[row["doc_id"]].encode()).digest()
    left = exact_dedup.without_duplicates(docs.union(docs))
    assert left.count() == len(set(even.values())) and left.columns == docs.columns
    assert exact_dedup.duplicate_texts(empty).count() == 0


def test_shards_are_even_and_edits_move_few_slots(spark, docs, empty, scratch):
    rows = sharding.shard_documents(docs.where("length(text) < 3000"), scratch + "/map", shards=4).collect()
    loads = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert max(loads) < 1.15 * min(loads)
    for k in range(4):
        places = sorted(r["place"] for r in rows if r["shard"] == k)
        assert places == list(range(len(places)))
    assert all(r["text_crc32"] == zlib.crc32((made_up_rows()[r["doc_id"]][1] or "").encode()) for r in rows)
    first = spark.read.parquet(scratch + "/map/v1")
    grown = sharding.balance_slots(first.select("slot", "part", "bytes", "rows"), 5, first)
    moved = grown.join(first.select("slot", "part", F.col("shard").alias("old")), ["slot", "part"]).where("shard != old")
    assert {r["version"] for r in grown.collect()} == {2} and 0 < moved.count() < first.count() / 2
    assert sharding.shard_documents(empty, scratch + "/none").count() == 0


def test_only_a_text_too_large_for_a_shard_is_spread(spark, scratch):
    sizes = {0: (100, 900), 1: (3, 4000), 2: (1, 20_000)}
    rows = [(1000 * t + i, chr(97 + t) * size) for t, (count, size) in sizes.items() for i in range(count)]
    rows += [(10_000 + i, f"text {i // 2} " * 100) for i in range(120)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/map", shards=12, slots=2).collect()
    texts = dict(rows)
    shards = {}
    for r in placed:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert [text[0] for text, where in shards.items() if len(where) > 1] == ["a"]


def test_near_duplicates_match_brute_force(docs, empty):
    runs = {r[0]: set(minhash_dedup.shingles(r[1] or "").tolist()) for r in made_up_rows()}
    group = {i: i for i in runs}
    for i in runs:
        for j in range(i):
            if runs[i] and runs[j] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: r["component_id"] for r in minhash_dedup.near_duplicates(docs).collect()}
    assert got == group and minhash_dedup.near_duplicates(empty).count() == 0


def test_pairs_in_a_crowd_on_one_template_are_found(spark):
    """Invented form letters with six fields: 0.75 to each other, and 0.82 where two share two of the fields."""
    rng = random.Random(6)
    form = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(210)]
    rows = []
    for i in range(400):
        letter = list(form)
        for field in range(6):
            letter[17 + 35 * field] = f"pair{i // 2}x{field}" if field < 2 else f"own{i}x{field}"
        rows.append((i, " ".join(letter)))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_dart_agreement_estimates_weighted_similarity():
    items = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.linspace(0.5, 3, 200)
    other = weights * np.where(np.arange(200) < 100, 1.0, 0.4)
    a, b = (minhash_dedup.dart_signature(items, w, 4000) for w in (weights, other))
    assert (a == b).mean() == pytest.approx(other.sum() / weights.sum(), abs=0.04)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200 + i, v) for i, v in enumerate(odd)]
    got = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r["vec_id"]: r["n_links"] for r in got}
    assert len(got) == len(rows) and all(found[200 + i] == 0 for i in range(5))
    assert sum(found[i] for i in range(95)) >= 0.9 * links.sum() > 0
    assert all(found[i] <= links[i] for i in range(95))


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, count in ((16, 20), (8, 10)):
        base = rng.normal(size=(count, size))
        rows += [v.tolist() for v in np.concatenate([base, base * 2 + 1e-3])]
    got = vector_dedup.similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    found = {r["vec_id"]: r["component_id"] for r in got.where("n_links > 0").collect()}
    assert found == {i: i % 20 if i < 40 else 40 + i % 10 for i in range(60)}


def test_repeated_passages_match_brute_force(docs, empty):
    data = {r[0]: (r[1] or "").encode() for r in made_up_rows()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    for row in repeated_spans.without_repeats(docs).collect():
        text = data[row["doc_id"]]
        gone = {k for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row["kept"]) == bytes(c for k, c in enumerate(text) if k not in gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(gone))
    assert repeated_spans.without_repeats(empty).count() == 0


def test_repeated_passages_in_rows_that_share_or_lack_an_id(spark):
    rng = random.Random(9)
    passage, other = ("".join(rng.choices("abcdef ", k=400)) for _ in range(2))
    rows = [(1, f"start {passage} end"), (1, "short"), (None, passage), (None, f"{other}!"), (2, other), (3, "".join(rng.choices("xyz", k=900))),
            (4, "twice " * 50), (4, "twice " * 50)]
    found = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])[:12]) for r in found) == sorted([
        ("1", 410, 400, 1, b"start  end"), ("1", 5, 0, 0, b"short"), ("None", 400, 400, 1, b""), ("None", 401, 400, 1, b"!"),
        ("2", 400, 400, 1, b""), ("3", 900, 0, 0, rows[5][1][:12].encode()), ("4", 300, 300, 1, b""), ("4", 300, 300, 1, b"")])
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in found)


def test_doubtful_runs_grow_with_the_corpus_only(spark):
    """Rows searched again for each megabyte, in invented texts of which some share passages."""
    def searched(count):
        rng = random.Random(count)
        shared = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(count // 10)]
        texts = ["".join(rng.choices("abcdefgh ", k=2000)) + (shared[i // 3] if i % 3 == 0 and i // 3 < len(shared) else "") for i in range(count)]
        texts += shared
        pieces = spark.createDataFrame([(i, 0, t.encode()) for i, t in enumerate(texts)], "row long, at int, body binary")
        _, doubtful = repeated_spans.judged(repeated_spans.string_runs(pieces, repeated_spans.RUN_STRINGS[0]))
        return repeated_spans.string_runs(repeated_spans.cut_out(pieces, doubtful), repeated_spans.RUN_STRINGS[1]).count() / count

    assert searched(2000) < 1.3 * searched(200)


def test_pieces_and_tokens_equal_the_libraries(docs, empty):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    model = piece_encoding.default_model()
    library = SentencePieceProcessor(model_file=model)
    encoded = piece_encoding.encode_texts(docs, model)
    assert all(r["pieces"] == library.encode(r["text"] or "") for r in encoded.collect())
    back = piece_encoding.decode_texts(encoded.where("exact").withColumnRenamed("text", "before"), model)
    assert back.where("text != coalesce(before, '')").count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = Tokenizer.from_file(path)
    counted = token_counts.with_token_counts(docs, path).collect()
    assert all(r["n_tokens"] == len(counter.encode(r["text"] or "", add_special_tokens=False).ids) for r in counted)
    assert token_counts.with_token_counts(empty, path).count() == 0


def test_classifiers_on_held_out_labels(spark, tables, docs):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = quality.score_all_documents(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.9
    graded = toxicity.grade_all_documents(spark, tables).join(labels.select("doc_id", F.col("toxic").alias("wanted")), "doc_id")
    clean = graded.where("wanted = 0")
    assert clean.where("toxic").count() < 0.03 * clean.count()
    none = labels.limit(0)
    assert quality.good_documents(docs, none).count() == 60
    assert toxicity.with_severity(docs, toxicity.fit_severity(docs, none)).where("toxic").count() == 0


def test_texts_without_labels_serve_however_many_have_one(spark, monkeypatch):
    docs = spark.range(80).select(F.col("id").alias("doc_id"), F.lit("a plain text").alias("text"))
    labels = docs.where("doc_id < 50").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    fitted = []
    monkeypatch.setattr(toxicity, "fit_texts", lambda rows, toxic, others: fitted.append((len(rows), len(others))))
    toxicity.fit_severity(docs, labels, sample_rows=10)
    assert fitted == [(10, 10)]


def test_toxic_texts_are_found_with_few_labels(spark, data_root, tables):
    few, more = ([spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]
                 for folder in (f"{data_root}/sf0.001", tables))
    for docs, labels in (few, more):
        model = toxicity.fit_severity(docs, labels)
        unseen = more[0].join(more[1].where(held_out()).select("doc_id", F.col("toxic").alias("wanted")), "doc_id")
        graded = toxicity.with_severity(unseen, model).select("wanted", "toxic").collect()
        found = [r["toxic"] for r in graded if r["wanted"] == 1]
        assert sum(found) >= 0.5 * len(found) > 0
        assert sum(r["toxic"] for r in graded if r["wanted"] == 0) < 0.05 * len(graded)


def test_two_dozen_labels_and_texts_without_labels_find_insults():
    """Made-up texts: common words, rare words and, in a tenth of them, two of six invented insults."""
    rng = random.Random(8)
    rare = [f"rare{k}" for k in range(400)]
    insults = ["blotterhead", "murkface", "snigwit", "crumblurk", "drosselpot", "vilefink"]

    def text(toxic):
        return " ".join(rng.choices(WORDS, k=30) + rng.choices(rare, k=12) + (rng.sample(insults, 2) if toxic else []))

    marks = np.arange(24) % 2 == 1
    words = [toxicity.text_words(text(m)) for m in marks]
    others = [toxicity.text_words(text(k % 10 == 0)) for k in range(1500)]
    model = toxicity.fit_texts(words, marks, others)
    assert (model.severity(pd.Series([text(True) for _ in range(50)])) >= 0.5).mean() > 0.9
    assert (model.severity(pd.Series([text(False) for _ in range(200)])) >= 0.5).mean() < 0.03


def test_pipeline_stages_keep_their_columns(spark, tables, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), SCHEMA)
    assert corpus_pipeline.STAGES[-1][1](spark, kept, tables).where("n_pieces > 0").count() > 0


def test_fitting_quality_takes_less_memory_than_the_features():
    rng = np.random.default_rng(1)
    rows = [rng.choice(1 << quality.SLOT_BITS, 20_000, replace=False).astype(np.int32) for _ in range(200)]
    good = np.arange(200) % 3 > 0
    tracemalloc.start()
    try:
        quality.fit_hinge(rows, quality.log_count_ratios(rows, good), good)
        assert tracemalloc.get_traced_memory()[1] < sum(r.nbytes for r in rows)
    finally:
        tracemalloc.stop()
