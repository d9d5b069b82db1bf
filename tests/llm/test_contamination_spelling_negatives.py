"""Benchmark passages, spelling variants and hard negatives on made-up rows, held against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import decontamination, hard_negatives, spelling

VOCABULARY = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove"]


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows_of(text):
    words = words_of(text)
    return {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} if words else set()


def made_up_passages():
    """Invented texts that hold whole, cut and altered benchmark items, and odd rows."""
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randint(12, 25)))) for i in range(8)]
    items += [(8, "Fjord, grove"), (9, "unseen"), (10, ""), (11, None), (12, items[0][1]), (None, "lonely birch item"),
              (13, "É—中 É—中 x"), (2, "second text of item two"), (10**12, "Delta")]
    docs = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randint(0, 40)))) for i in range(40)]
    docs += [(100, f"Before it: {items[0][1].upper()}! after"), (101, items[1][1][:70]), (102, None), (103, ""), (104, "fjord\n\tGROVE"),
             (105, "a lonely Birch item"), (106, "é—中 é—中 x"), (107, "É—中 É—中 X É—中 É—中 x"), (None, items[3][1]), (108, items[4][1] * 200),
             (109, "the second text of item two, " + items[2][1]), (100, "another text with the same id"), (104, "fjord\n\tGROVE")]
    return docs, items


def test_contaminated_words_and_items(spark):
    docs, items = made_up_passages()
    found = decontamination.contaminated_documents(
        spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n_words int, name string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    wanted = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            for window in windows_of(item):
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(item_id)
        wanted.append((str(doc_id), len(words), len(hit), sorted(str(i) for i in ids if i is not None), bool(hit)))
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found.collect()]
    assert sorted(got) == sorted(wanted)
    assert any(r[4] for r in got) and not all(r[4] for r in got)


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    clean = decontamination.contaminated_documents(docs, items.limit(0)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["contaminated"]) for r in clean) == [(1, 2, 0, False), (2, 0, 0, False)]
    assert decontamination.contaminated_documents(docs.limit(0), items).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaab", "z" * 3000, "z" * 3001]
    uses = Counter({word: rng.choice([1, 2, 3, 25, 40, 600]) for word in base})
    uses |= Counter({"bridges": 600, "bridgez": 40, "bridgzz": 3})
    texts = [(i, " ".join(rng.sample([w, w.capitalize(), w + "."], 1)[0] for w in part))
             for i, part in enumerate(np.array_split(np.array(list(uses.elements()), object), 12))]
    texts += [(50, None), (51, ""), (None, "12 short ones"), (52, "É" + "a" * 7)]
    counts = Counter()
    for _, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            counts[run] += len(run) >= 7
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    got = {r["word"]: r for r in spelling.group_words(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()}
    assert set(got) == set(counts)
    for word, row in got.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row["n"], row["n_near"], row["form"], row["form_n"], row["root"]) == (
            counts[word], len(near[word]), forms[word], counts.get(forms[word]), root)
    assert any(r["form"] and r["form"] != r["root"] for r in got.values())


def test_spelling_of_no_documents(spark):
    assert spelling.group_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def mined(rows, every=50):
    """Hard negatives by comparing every anchor with every row."""
    sound = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or not vector or any(v is None or not math.isfinite(v) for v in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(v))) for v in vector])
        sound[vec_id] = min(sound.get(vec_id, row), row)
    out = []
    for a, (label, x) in sound.items():
        if a % every:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, (other, y) in sound.items() if b != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(a, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fits[:3])]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        vector = middles[i % 6] + rng.normal(size=12) * 0.4
        rows.append((i, [float(v) for v in vector / np.linalg.norm(vector)], int(rng.integers(0, 4))))
    rows += [(1000, rows[3][1], 1), (1001, rows[3][1], 2), (1050, rows[3][1], 2), (1100, None, 1), (1101, [None] * 12, 1), (1102, [float("nan")] * 12, 1),
             (1150, [float("inf")] * 12, 1), (1200, [0.0] * 12, 1), (None, rows[0][1], 1), (1250, rows[0][1], None), (1300, [], 2),
             (1350, [0.5, 0.5], 3), (50, rows[7][1], 0), (1400, rows[8][1], 9)]
    return rows


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_hard_negatives(spark, block_rows):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = hard_negatives.hard_negatives(table, block_rows=block_rows, anchor_rows=5).collect()
    assert sorted(tuple(r) for r in found) == mined(rows)


def test_hard_negatives_need_other_labels(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(60)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = hard_negatives.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    steps = np.diff(cells[np.argsort(places)], axis=0)
    assert (np.abs(steps).sum(1) == 1).all()
