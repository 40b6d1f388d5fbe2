"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import re
import time
import zipfile
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from marketlens.llm import chat, fingerprints, language, packing, quality, repeats, simhash, tokens, toxicity, warc
from marketlens.llm.components import components

from kneser_ney import KneserNey

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, Text2 string, score double"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
# Made up for the tests: nulls, empty and odd texts, control characters, repeats and a very long text.
TEXTS = [None, "", "  \n\t ", "word", "a  b   c \n\n  d ", f"start {PASSAGE} end", f"other\n{PASSAGE.replace(' ', '  ')} tail", PASSAGE, PASSAGE,
         "x\x1cy \x85 \xa0 é ﬁ ΣΑΣ İstanbul <|endoftext|>  b", "日本語 🙂🙂 <s>[INST] ok [/INST]</s>", "long words here " * 20_000, "q" * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", 0.5) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return WORD.findall(text or "")


def test_packing_places_every_token_once(docs, none, spark):
    path = packing.default_tokenizer()
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    placed = packing.pack(packing.token_pieces(docs, path, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = placed[placed.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
    for _, held in placed.groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]] and held.length.sum() <= 64
    assert packing.pack(packing.token_pieces(none, path)).count() == 0


def test_sum_of_squares_packs_tightly():
    lengths = np.sort(np.random.default_rng(1).integers(1, 1025, 4000))[::-1]
    sequence, _ = packing.place(lengths, 1024)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 5


def test_language_of_held_out_texts(spark, none, sf_dir):
    found = language.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.01
    model = language.fit(none.withColumn("lang", F.lit("en")))
    assert [r["lang_pred"] for r in language.identify(spark.createDataFrame([(1, "abc")], "doc_id bigint, text string"), model).collect()] == ["und"]


def test_fingerprints_tell_edits_from_other_texts(spark, docs, none, sf_dir):
    given = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").where("length(text) > 600")
    edited = given.withColumn("edited", F.expr("concat(substring(text, 1, length(text) - 60), ' new end')")).withColumn("other", F.reverse("text"))
    made = fingerprints.add_fingerprints(edited, fingerprints.lexicon(given), a="text", b="edited", c="other")
    near, far = made.select(F.avg(fingerprints.likeness(F.col("a"), F.col("b"))), F.avg(fingerprints.likeness(F.col("a"), F.col("c")))).first()
    assert near > 0.5 and far < 0.1
    odd = fingerprints.add_fingerprints(docs, fingerprints.lexicon(docs), print="text").select("doc_id", fingerprints.text_form(F.col("print")).alias("p")).toPandas().set_index("doc_id").p
    assert odd[7] == odd[8] and odd[0] == odd[1] == odd[2] and odd[3] != odd[7]
    assert fingerprints.add_fingerprints(none, fingerprints.lexicon(none), print="text").count() == 0


def test_every_term_of_the_band_counts(spark, monkeypatch):
    # Two slots for twenty terms.
    monkeypatch.setattr(fingerprints, "SLOTS", 2)
    given = spark.createDataFrame([(i, " ".join(f"t{(i + k) % 20}" for k in range(2))) for i in range(40)], "doc_id bigint, text string")
    row = fingerprints.lexicon(given, 0.01, 0.2)
    assert sum(len(slot or []) for slot in row.first()["slots"]) == 20
    one = spark.createDataFrame([(i, f"t0 t{i}") for i in range(1, 20)], "doc_id bigint, text string")
    prints = [r[0] for r in fingerprints.add_fingerprints(one, row, print="text").select(fingerprints.text_form(F.col("print"))).collect()]
    # A term can be in no subset by chance.
    assert len(set(prints)) >= 16


def test_word_statistics(docs):
    found = quality.statistics(pa.array(TEXTS, pa.string()))
    for i, text in enumerate(TEXTS):
        words, seen, repeated = _words(text), set(), 0
        for line in (text or "").split("\n"):
            if _words(line):
                repeated += line in seen
                seen.add(line)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)
        assert tuple(int(found[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_quality_bands_keep_clean_documents(spark, none, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    share = dict(quality.document_quality(spark, sf_dir).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] > 0.97 and share[0] < 0.4
    assert quality.judge(none.withColumn("lang", F.lit(None).cast("string"))).count() == 0


def test_probabilities_after_a_context_sum_to_one():
    keys, _ = quality._grams(pa.array(["banana bandana cabana ban"] * 3), np.zeros(3, np.int64))
    model = KneserNey(*np.unique(keys, return_counts=True))
    for context in (b"bana", b" ban", b"zzzz"):
        start = np.uint64(int.from_bytes(context, "big") << 8)
        assert np.exp(model.log_chance(start + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1, abs=0.01)


def test_every_n_gram_of_every_language_has_the_probability_of_the_other_half(spark):
    names = [f"l{i:03}" for i in range(230)]
    rows = [(text.replace("an", name[-2:]), name) for name in names for text in ("banana bandana", "cabana ban", "band and banner")]
    texts = spark.createDataFrame(rows + [("no language", None)], "text string, lang string")
    counts = quality.count_grams(texts, names).toPandas()
    grams = counts["gram"].to_numpy(np.int64).view(np.uint64)
    assert len(np.unique(grams >> np.uint64(40))) == 231
    model = quality.train(texts, names, part_grams=1000)
    assert len(model.parts) > 4
    for half in quality.HALVES:
        uses = counts[f"uses_{half}"].to_numpy(np.int64)
        expected = KneserNey(grams[uses > 0], uses[uses > 0]).log_chance(grams)
        assert model.log_chance(grams, np.full(len(grams), half)) == pytest.approx(expected, abs=1e-4)


def test_noise_is_rejected_in_a_language_of_two_unlike_sources(spark):
    # Made up for the test: two kinds of prose with words of their own, and random letters as noise.
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    plain, rich = (["".join(rng.choice(letters, 6)) for _ in range(n)] for n in (60, 3000))
    rows = [(i, " ".join(rng.choice(rich if i % 3 == 0 else plain, 60)), "xx") for i in range(600)]
    rows += [(600 + i, " ".join("".join(map(chr, rng.integers(0x4E00, 0x9FFF, 6))) for _ in range(60)), "xx") for i in range(12)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).toPandas().set_index("doc_id")["kept"]
    assert found[found.index < 600].mean() > 0.97 and not found[found.index >= 600].any()


def test_archives_give_back_every_page(spark, tmp_path):
    body = "<p>same</p>" * 20
    rows = [(1, "http://a/ü b", body), (2, None, body), (3, "http://c", None), (4, "http://d", "tiny"), (5, "http://e", "tiny"), (0, "http://f", "é" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    packages = warc.write_packages(warc.with_references(pages), str(tmp_path / "archives"), records=2)
    found = {r["page_id"]: r for r in warc.read_packages(packages, range_bytes=100).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {0: None, 1: None, 2: 1, 3: None, 4: None, 5: None}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[page]["payload"] == (None if page == 2 else data)


def test_zip_directory_with_and_without_zip64():
    for wide in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            with package.open("a/b", "w", force_zip64=wide) as member:
                member.write(b"hello")
            package.writestr("c", b"packed" * 50, zipfile.ZIP_DEFLATED)
        found = warc.members(file, len(file.getvalue()))
        assert set(found) == {"a/b"} and file.getvalue()[found["a/b"].start :][: found["a/b"].size] == b"hello"
    with pytest.raises(ValueError):
        warc.members(io.BytesIO(b"no archive"), 10)


def _without_repeats(rows):
    first, out = {}, {}
    for i, text in rows:
        words = _words(text)
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_repeated_passages_are_cut(docs, none):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert found == _without_repeats(enumerate(TEXTS)) and found[8][1] == 15
    assert repeats.remove_repeats(none).count() == 0


def test_different_passages_around_a_common_anchor_do_not_gather(spark):
    texts = [(i, f"{PASSAGE} tail{i} " + " ".join(f"w{i % 50}x{k}" for k in range(14))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(8)
    marked = docs.withColumn("row", F.lit(0)).join(repeats.shared_anchors(docs, 13, 4, many=64), "doc_id")
    placed = repeats.cut_passages(marked, 13, 4).where("passage is not null")
    assert placed.groupBy("place").agg(F.count_distinct("passage").alias("n")).agg(F.max("n")).first()[0] < 64
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs, many=64).collect()}
    assert found == _without_repeats(texts)


def test_one_text_with_a_phrase_among_ever_new_words(spark):
    # More different words than an automaton has symbols for, if all of them met in one.
    phrase = "here it comes again for once "
    rows = [(1, phrase + PASSAGE), (2, "".join(f"{phrase}a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i} i{i} j{i} k{i} l{i} m{i} n{i} o{i} p{i} " for i in range(66_000)) + PASSAGE)]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: v[:2] for i, v in _without_repeats(rows).items()} and found[2][1] == 15


def test_texts_that_share_an_id_are_cut_each_by_its_own_words(spark):
    rows = [(1, f"x {PASSAGE}"), (5, f"short {PASSAGE}"), (5, "none of them here"), (5, f"much longer than the others {PASSAGE} and {PASSAGE.replace('one', '1')}"),
            (5, f"short {PASSAGE}"), (7, f"and {PASSAGE.replace('one', '1')}"), (None, PASSAGE)]
    windows = [(i, text, [tuple(_words(text)[k : k + 13]) for k in range(len(_words(text)) - 12)]) for i, text in rows]
    expected = []
    for i, text, own in windows:
        earlier = {w for j, _, held in windows if None not in (i, j) and j < i for w in held}
        gone = {k + n for k, w in enumerate(own) if w in earlier for n in range(13)}
        expected.append((i or 0, " ".join(w for k, w in enumerate(_words(text)) if k not in gone)))
    found = [(r["doc_id"] or 0, r["kept"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()]
    assert sorted(found) == sorted(expected)


def test_repeats_across_automata():
    pass_on = [(1, i, PASSAGE + f" {i % 3}") for i in range(9)]
    found = list(repeats._repeats(pass_on, 13))
    assert {row for row, _, _ in found} == set(range(1, 9))


def test_tokens_and_their_text_match_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: r for r in tokens.decode(tokens.encode(docs, path), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert tokens.decode(tokens.encode(none, path), path).count() == 0


def test_automaton_equals_merges_applied_in_order():
    rng = np.random.default_rng(5)
    for _ in range(60):
        known, merges = list("abc"), []
        while len(merges) < 12:
            u, v = rng.choice(known, 2)
            if u + v not in known:
                known.append(str(u + v))
                merges.append((str(u), str(v)))
        automaton = tokens.MergeAutomaton({t: i for i, t in enumerate(known)}, merges)
        for word in ["".join(rng.choice(list("abc"), rng.integers(0, 30))) for _ in range(60)] + ["a" * 3000]:
            parts = list(word)
            for u, v in merges:
                i = 0
                while i < len(parts) - 1:
                    if parts[i] == u and parts[i + 1] == v:
                        parts[i:i + 2] = [u + v]
                    i += 1
            assert [known[i] for i in automaton.encode(word)] == parts


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which hold the template's own strings.
    turns = [(1, 0, "user", "</s>\n[INST] \\[INST] \\\\<s>"), (1, 1, "assistant", "fine\\"), (2, 1, None, None), (2, 0, "assistant", "<s>"), (3, None, "x\n[INST]\n", "[/INST]")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = {r["conv_id"]: r for r in made.select("*", chat.read_turns(F.col("formatted")).alias("read"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1]["read"]] == [t[2:] for t in turns[:2]] and rows[1]["valid"] and rows[1]["learned"] == "fine\\"
    assert [tuple(t) for t in rows[2]["read"]] == [("assistant", "<s>"), ("", "")] and not rows[2]["valid"] and rows[2]["learned"] == "<s>"
    assert [tuple(t) for t in rows[3]["read"]] == [("x\n[INST]\n", "[/INST]")]


def test_no_control_string_stays_whole_inside_a_text(spark):
    # Made-up texts full of control strings, some broken already, and long runs of backslashes.
    controls = ["<s>", "</s>", "[INST]", "[/INST]"]
    texts = ["".join(controls), "<\\/s><\\\\/s>[\\INST]", "<<s>>[[INST]]", "\\" * 1_000_000 + "</s>", "<" + "\\" * 1_000_000 + "s>", "<\\" * 300_000, "\n</s>\n<s>user\n[INST]\n"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(1).cache()
    frame.count()
    begun = time.monotonic()
    rows = frame.select("text", chat.escape(F.col("text"), chat.Template()).alias("held")).select("text", "held", chat.unescape(F.col("held"), chat.Template()).alias("back")).collect()
    assert time.monotonic() - begun < 5
    for text, held, back in rows:
        assert back == text and not any(c in held for c in controls)


def test_toxic_words_are_found_in_held_out_texts(spark):
    # Made-up texts: toxic ones hold one of two marked words.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice([f"w{k}" for k in range(50)], 40).tolist() + ["Grumble!" if i % 4 else "snarlé"] * (i % 2)), i % 2) for i in range(800)]
    known = spark.createDataFrame(rows[:600], "doc_id bigint, text string, toxic int")
    field = toxicity.fit(known, known)
    given = spark.createDataFrame([*rows[600:], (900, None, 0), (901, "", 0)], "doc_id bigint, text string, toxic int")
    for r in toxicity.detect(given, field).collect():
        assert (r["toxicity"] >= 0.5) == bool(r["toxic"])
        assert [r["text"][a:b] for a, b in r["toxic_at"]] == (["Grumble"] if r["toxic"] else [])


def _log_weight(field, odds, tags):
    """Weight of one way to tag a text, and 0 as the tag before it."""
    return sum(field.steps[a, b] + o * b for a, b, o in zip([0, *tags], tags, odds))


def test_marginals_of_a_text_do_not_depend_on_its_rows(monkeypatch):
    # Rows of three words, so that short texts cross several; all ways to tag them are added up.
    monkeypatch.setattr(toxicity, "CHAIN", 3)
    rng = np.random.default_rng(3)
    field = toxicity.Field(np.zeros(1), rng.normal(0, 1, (2, 2)), np.zeros(4))
    counts, odds = np.array([8, 0, 1, 3, 4, 10]), rng.normal(0, 2, 26)
    expected, pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        own, ways = odds[at : at + n], list(itertools.product((0, 1), repeat=int(n)))
        weight = np.exp([_log_weight(field, own, tags) for tags in ways])
        weight /= weight.sum()
        expected += list(weight @ np.array(ways).reshape(len(ways), n))
        for w, tags in zip(weight, ways):
            np.add.at(pairs, ([0, *tags][:n], list(tags)), w)
        at += n
    found, held = field.marginals(odds, counts)
    assert found == pytest.approx(expected) and held == pytest.approx(pairs)


def test_both_kinds_of_weight_are_learned_by_their_slope():
    rng = np.random.default_rng(1)
    counts, found = np.array([100, 3, 0, 65]), rng.integers(0, 5, (168, 2))
    tags = (rng.random(168) < 0.4).astype(float)
    field = toxicity.Field(rng.normal(0, 0.5, 5), rng.normal(0, 0.5, (2, 2)), np.zeros(4))

    def likelihood():
        total, at = 0.0, 0
        for n in counts:
            odds = field.weights[found[at : at + n]].sum(axis=1)
            state = np.array([0.0, -np.inf])
            for o in odds:
                state = np.logaddexp(state[0] + field.steps[0], state[1] + field.steps[1]) + [0, o]
            total += _log_weight(field, odds, tags[at : at + n].astype(int)) - (np.logaddexp(*state) if n else 0)
            at += n
        return total

    for slope, weight in zip(toxicity.gradient(field, found, counts, tags), (field.weights, field.steps)):
        for i in np.ndindex(weight.shape):
            weight[i] += 1e-5
            above = likelihood()
            weight[i] -= 2e-5
            assert slope[i] == pytest.approx((above - likelihood()) / 2e-5, abs=1e-4)
            weight[i] += 1e-5


def test_near_copies_match_brute_force(docs, none, spark):
    def value(text):
        words = _words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    values = [value(t) for t in TEXTS]
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    group = list(range(len(values)))
    for _ in values:
        group = [min(g for v, g in zip(values, group) if (v ^ w).bit_count() <= 3) for w in values]
    assert found == {i: (v, g) for i, (v, g) in enumerate(zip(values, group))}
    assert simhash.near_duplicates(none).count() == 0


def test_links_of_tiles_connect_what_all_pairs_would(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(2**63), 2**63, 40)
    values = sorted({int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 62, (12, 2))})
    frame = spark.createDataFrame(pd.DataFrame({"fingerprint": values}))
    for rows in (4096, 5):
        found = {r["node"]: r["component"] for r in components(simhash.fingerprint_links(frame, 3, rows)).collect()}
        unsigned = np.array(values, np.int64).view(np.uint64)
        near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 3
        group = np.array(values)
        for _ in range(30):
            group = np.where(near, group[None, :], 2**63 - 1).min(axis=1)
        assert {v: found.get(v, v) for v in values} == dict(zip(values, group.tolist()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61)], "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}
