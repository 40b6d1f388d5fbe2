"""Ranked search, hard negatives and source mixing against plain versions of each."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing, negatives, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _ranked(docs, items, k):
    """Scores worked out document by document."""
    held = {i: Counter(_terms(text)) for i, text in docs}
    held = {i: c for i, c in held.items() if c}
    total = sum(sum(c.values()) for c in held.values())
    spread = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 50 + 50 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if t in c)
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: words of falling frequency, many equal texts, and odd ones.
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(80)]
    chance = 1 / np.arange(1, 81)
    rows = [(i, " ".join(rng.choice(words, rng.integers(1, 40), p=chance / chance.sum()))) for i in range(600)]
    rows += [(i, "w3, W40-w41") for i in range(600, 700)]
    return [*rows, (700, None), (701, ""), (702, " .,\x7f\n"), (703, "Émile émile w60_w61 日本"), (704, "w70 " * 200_000)]


def test_search_finds_the_best_of_all_documents(spark, texts):
    items = [(1, "w3 w40 W41 w3"), (2, "w60 w70 w0 w1 w2 w5"), (3, None), (4, "nowhere"), (5, "Émile"), (6, " ".join(f"w{i}" for i in range(80)))]
    docs = spark.createDataFrame([(t, i, 0.5) for i, t in texts], "text string, doc_id bigint, score double").repartition(5)
    given = spark.createDataFrame(items, "item_id bigint, text string")
    for k, uses in ((50, 1_000_000), (3, 200)):
        assert sorted(map(tuple, search.search(docs, given, k, uses).collect())) == _ranked(texts, items, k)
    assert search.search(docs.limit(0), given).count() == 0 and search.search(docs, given.limit(0)).count() == 0


def test_search_in_blocks_of_queries(spark, texts):
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(20)], "item_id bigint, text string")
    assert len(list(search.query_blocks(items, 10))) == 4
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    queries = next(search.query_blocks(items))
    counts = search.statistics(docs, queries)
    assert counts[search._DOCS] == sum(bool(_terms(t)) for _, t in texts) and counts[search._TERMS] == sum(len(_terms(t)) for _, t in texts)


def test_closed_accumulators_go_on_to_exact_scores():
    best = search.Best(2)
    lists = [(np.array([0, 1]), np.array([50, 40])), (np.array([1, 2]), np.array([20, 20])), (np.array([0, 1, 2, 3]), np.array([5, 6, 7, 8]))]
    search.rank_block([(d, g.astype(np.int64)) for d, g in lists], np.array([10, 11, 12, 13]), best)
    assert best.ids.tolist() == [11, 10] and best.scores.tolist() == [66, 55]


def test_residues_give_exact_products():
    rng = np.random.default_rng(0)
    for width, size in ((64, 300), (2500, 40), (3, 9_000_000)):
        a, b = rng.integers(-size, size, (7, width)), rng.integers(-size, size, (9, width))
        ways = negatives.Residues.within(width * size**2)
        assert (ways.products(ways.split(a), ways.split(b)) == a @ b.T).all()
    with pytest.raises(ValueError):
        negatives.Residues.within(1 << 60)


def _mined(rows, k=5):
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark):
    # Made-up vectors: some equal, some of other lengths, some without a sound component.
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(0, 3)), rng.normal(0, 1, 6).round(1).tolist()) for i in range(300)]
    rows += [(i, i % 2, [1.5, 1.0]) for i in range(300, 340)] + [(340, 7, [0.1] * 6), (350, 1, [])]
    odd = [(400, 1, None), (410, None, [1.0]), (420, 1, [1.0, None]), (430, 1, [float("nan")]), (440, 1, [float("inf")]), (None, 1, [1.0])]
    frame = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<float>").withColumn("rank", F.lit("x"))
    whole = negatives.whole_vectors(frame)
    expected = _mined([(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows])
    for sizes in ({}, {"tile_rows": 50, "block_rows": 7}):
        assert sorted(map(tuple, negatives.hard_negatives(whole, F.col("id") % 10 == 0, **sizes).collect())) == expected
    assert negatives.hard_negatives(whole.limit(0), F.col("id") % 10 == 0).count() == 0


def test_targets_share_what_small_sources_cannot_hold(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "d": 300, None: 40, "é": 0}
    found = {r["source"]: r for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "é", None], (1, 2, 3, 1, 2, 3)))
    # Share by weight, hold back what is over a limit, and share that again until none is over.
    target, rest = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        free = [s for s in sizes if target[s] < 3 * sizes[s] - 1e-9]
        part = rest / sum(weights[s] for s in free)
        rest = 0.0
        for s in free:
            target[s] += part * weights[s]
            rest += max(0.0, target[s] - 3 * sizes[s])
            target[s] = min(target[s], 3.0 * sizes[s])
    assert {s: r["target"] for s, r in found.items()} == pytest.approx(target)


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "abcde"[min(int(rng.exponential(1)), 4)], int(rng.pareto(1.5) * 20)) for i in range(5000)]
    rows += [(6000, None, 7), (6001, None, 0), (None, "a", 3), (None, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("target", F.lit("replaced"))
    found = mixing.mix(docs).select("doc_id", "source", "size", "target", "copies").collect()
    assert len(found) == len(rows) and found != [] and max(r["copies"] for r in found) <= 3
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]], largest[r["source"]] = r["target"], max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] + 1 for s in targets)
    again = mixing.mix(docs.repartition(3)).select("doc_id", "source", "size", "target", "copies").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    emitted = mixing.emit_copies(mixing.mix(docs))
    assert emitted.count() == sum(r["copies"] for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", " \n", "a", " a\tb\x0bc\x1cd \xa0 é\r\n", "w " * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count(F.col("text"))).collect()
    assert [n for _, n in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
