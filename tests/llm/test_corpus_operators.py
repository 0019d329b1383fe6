"""Corpus operators against brute-force versions, exact round trips and held-out
accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from forecourt import config
from forecourt.llm import (byte_bpe, fingerprints, hashed_features, jaccard_join, language, mixing, quality, queries,
                           repeats, revisits, sharding, substring_dedup, suffix_dedup)
from forecourt.sources.writes import path_exists

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, _weight int"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, ties, and texts that are null, empty,
    very short, very long or only white space."""
    rnd = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    base, passage = text(120), text(70)
    texts = [None, "", " \n\t ", "one", "one", "two words", "two  words\n", "a b c", "#*$ 12 !!", "日本語 テキスト 🙂"]
    texts += [base] * 4 + [base + " tail", base.replace("W11 ", "W12 "), base.upper()]
    texts += [f"{text(rnd.randrange(5, 60))}\n{passage}  {text(rnd.randrange(5, 60))}" for _ in range(12)]
    for _ in range(12):                                     # a chain of small edits
        parts = base.split()
        parts[rnd.randrange(len(parts))] = "edit"
        base = " ".join(parts)
        texts.append(base)
    return texts + [text(20_000), ("same line\n" * 40), ("same line\n" * 90), text(13), text(12), text(50)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, ["en", None, "de"][i % 3], f"src{i % 4}" if i % 5 else None, None, "clash", 1)
            for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str, size: int) -> set:
    words = WORD.findall(text)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_fingerprints_estimate_likeness(docs, texts, empty):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert set(got) == set(texts)
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, r = texts[doc], got[doc]
        third = len(text) // 3
        edited = text[:len(text) - third] + texts[after][:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
        for near, other in ((r.near_edited, edited), (r.near_next, texts[after])):
            a, b = shingles(text, 5), shingles(other, 5)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert 0 <= near <= 1 and abs(near - exact) < 0.25
    assert len({got[d].fingerprint for d in texts if texts[d] == texts[30]}) == 1
    assert fingerprints.fingerprint_edits(empty).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_lose_no_link(docs, texts, empty, size, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {d: shingles(t.translate(lower), size) for d, t in texts.items()}
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, size, percent).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert jaccard_join.similar_groups(empty).count() == 0


def test_groups_larger_than_a_block_stay_whole(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.similar_groups(docs, 3, 90).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 300)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs, 3, 90).collect())) == whole


def test_documents_with_a_common_passage_are_no_candidates(spark, monkeypatch):
    """Half of each made-up text is common to all, too little for a link; only 0 and 1 are near copies."""
    own = lambda i: " ".join(f"{i}.{k}" for k in range(80))
    passage = own("all")
    rows = [(i, f"{own(i)} {passage}") for i in range(1, 40)] + [(0, f"{own(1)} {passage} end")]
    compared, link = [], jaccard_join._link_groups
    monkeypatch.setattr(jaccard_join, "_link_groups", lambda docs, members, *rest: compared.extend(
        r.doc_id for r in members.collect()) or link(docs, members, *rest))
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted(compared) == [0, 1]
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i == 1 else i for i in range(40)}


def test_segments_and_candidates_leave_the_scratch_folder(spark, docs, monkeypatch):
    made = []
    monkeypatch.setattr(jaccard_join, "scratch_path", lambda *a: made.append(config.scratch_path(*a)) or made[-1])
    jaccard_join.similar_groups(docs, 3, 90).count()
    left = [spark.read.option("recursiveFileLookup", "true").parquet(p).columns for p in made if path_exists(spark, p)]
    assert left and not {"segments", "tokens", "text"} & {c for columns in left for c in columns}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_segment_and_pass_the_counts(percent):
    rnd = np.random.default_rng(percent)
    for size in [1, 2, 3, 5, 9, 20, 60, 300, 1500] * 8:
        one = rnd.integers(0, 1 << 64, size, np.uint64)
        gone = rnd.integers(0, size * (100 - percent) // 100 + 1)            # the rest is enough for a link
        more = (100 * (size - gone) - percent * size) // percent
        two = np.concatenate([one[gone:], rnd.integers(0, 1 << 64, more, np.uint64)])
        key, first = np.concatenate([np.sort(one), np.sort(two)]), np.array([0, size, size + len(two)])
        owner, signature = jaccard_join._segments(key, first, percent)
        assert set(signature[owner == 0]) & set(signature[owner == 1])
        counts = jaccard_join.bin_counts(key, first)
        assert jaccard_join.may_link(counts, np.diff(first), np.array([7, 8]), percent).all()
        assert not jaccard_join.may_link(counts, np.diff(first), np.array([7, 7]), percent).any()


@pytest.mark.parametrize("cut,size", [(substring_dedup.remove_substrings, 13), (suffix_dedup.remove_passages, 50),
                                      (suffix_dedup.remove_passages, 13)])
def test_repeated_windows_are_cut(docs, texts, empty, cut, size):
    first = {}
    for doc in sorted(texts):
        words = WORD.findall(texts[doc])
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), doc)
    for r in cut(docs, size).collect():
        words = WORD.findall(texts[r.doc_id])
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < r.doc_id
                for k in range(size)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert WORD.findall(r.text) == [w for i, w in enumerate(words) if i not in gone]
        assert {i for a, b in r.removed for i in range(a, b)} == gone
        assert gone or r.text == texts[r.doc_id]
    assert cut(empty, size).count() == 0


@pytest.mark.parametrize("cut,size", [(substring_dedup.remove_substrings, 13), (suffix_dedup.remove_passages, 50)])
def test_frequent_anchors_change_nothing(docs, monkeypatch, cut, size):
    whole = sorted(map(tuple, cut(docs, size).collect()))
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 30 * size)        # more than 3 documents are many
    monkeypatch.setattr(repeats, "KNOWN_STRETCHES", 5)
    assert sorted(map(tuple, cut(docs, size).collect())) == whole


def test_languages_of_held_out_documents(spark, empty):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    aside = queries.held_out(F.col("doc_id"))
    model = language.fit_languages(docs, F.when(~aside, F.col("lang")))
    got = language.identify_languages(docs.where(aside), model, carry=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert sum(r.accepted for r in got) >= 0.99 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 #!"), (4, "🙂")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify_languages(odd, model).collect()} == {
        ("und", 0.0, False)}
    untaught = language.fit_languages(empty, F.col("lang"))
    assert {r.lang_pred for r in language.identify_languages(docs.limit(5), untaught).collect()} == {"und"}


def test_tokens_equal_the_reference_library(docs, texts):
    import tiktoken
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_texts(docs, ranks, decode=True).collect():
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == known.encode_ordinary(texts[r.doc_id]) and r.n_tokens == len(ids)
        assert r.decoded == texts[r.doc_id]
    machine = byte_bpe.Transducer(ranks)
    rnd = random.Random(2)
    odd = ["".join(rnd.choices("abehinorst' 1é🙂\n", k=rnd.randrange(60))) for _ in range(3000)]
    odd += ["a" * 3000, "<|endoftext|>", " \n\n x ", " " * 2100 + "x", "é" * 1500, "thequickbrownfox" * 200]
    odd += ["".join(rnd.choices("etaoinshrdlu", k=2600)) for _ in range(20)]
    coded = machine.encode(odd)
    assert [list(memoryview(c).cast("I")) if c else [] for c in coded] == [known.encode_ordinary(t) for t in odd]
    for ids, text in zip(coded, odd):
        assert "".join(byte_bpe.decode_stream(machine, (ids[i:i + 4] for i in range(0, len(ids), 4)))) == text


def test_shards_are_even_and_stable(docs):
    names = [f"s{i}" for i in range(20)]
    table = sharding.fill_table(names, 5003)
    sizes = Counter(table)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.fill_table(names[:-1], 5003)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.2 * 5003
    placed = sharding.assign_shards(docs, ["doc_id"], names)
    assert placed.count() == docs.count() and placed.columns == [c for c in docs.columns if c != "slot"] + ["slot", "shard"]
    with pytest.raises(ValueError):
        sharding.fill_table(names, 5000)


def test_revisits_find_the_latest_full_response(spark):
    at = lambda h: dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)
    rows = [(1, "http://www.A.com/x/?b=2&a=1&utm_source=q#top", at(0), 200, {"etag": "1", "content-type": "t"}, "one"),
            (2, "https://a.com/x?a=1&b=2", at(5), 200, {"etag": "2", "age": "9"}, "two"),
            (3, "https://a.com/x?a=1&b=2", at(3), 304, {"etag": "W/1", "content-type": "no"}, None),
            (4, "https://a.com:443/x/?b=2&a=1", at(50), 304, {"age": "1"}, None),
            (5, "https://a.com/x?a=1&b=2", at(60), 304, {"etag": "3"}, None),
            (6, "https://a.com/x?a=1&b=2", at(0), 304, {}, None),       # the same moment is not earlier
            (7, None, at(9), 304, None, None), (8, "https://a.com/x?a=1&b=2", None, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                          "headers map<string,string>, body string")
    got = {r.record_id: (r.outcome, r.source_id, r.headers, r.body) for r in revisits.resolve_revisits(records).collect()}
    none = ("no_earlier_response", None, None, None)
    assert got == {3: ("resolved", 1, {"etag": "W/1", "content-type": "t"}, "one"),
                   4: ("resolved", 2, {"etag": "2", "age": "1"}, "two"),
                   5: ("validators_differ", None, None, None), 6: none, 7: none, 8: none}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_mix_meets_its_budget(spark, empty):
    # Made-up corpus: b/x has few tokens, so its sibling b/y gives what b/x cannot.
    sizes = {("a", "x"): 300, ("a", "y"): 300, ("b", "x"): 10, ("b", "y"): 300}
    rows = [(i * 1000 + n, "w", top, leaf) for i, ((top, leaf), many) in enumerate(sizes.items()) for n in range(many)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    mixed = mixing.mix_sources(docs, levels, F.lit(1), {("a",): 1.0, ("b",): 2.0}, share=0.5, max_epochs=2, seed=3)
    got = Counter((r.top, r.leaf) for r in mixed.collect())
    assert got[("b", "x")] == 20 and abs(got[("b", "y")] - 283) <= 1
    assert abs(got[("a", "x")] - 76) <= 1 and abs(got[("a", "y")] - 76) <= 1
    assert mixing.mix_sources(empty, {"lang": F.col("lang")}, F.lit(1), {}).count() == 0


def test_quality_counts_and_verdict(spark, docs, texts, empty):
    none = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for r in quality.score_quality(docs, none).collect():
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i:i + 8])].append(i)
        twice = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words)) and r.kept == (not r.base_failed)
    root = data_dir("sf0.1")                # 200 labels of bad documents to learn from
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    taught = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    held = quality.score_quality(docs, taught).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in held) >= 0.95 * len(held)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    clash = ["score", "accepted", "n_words", "removed", "document", "_row", "_domain", "_text", "epoch", "component_id"]
    kept = docs = docs.withColumns({name: F.lit(name) for name in clash})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, "").checkpoint()
        assert after.columns == docs.columns and after.count() > 0
        assert after.join(kept, "doc_id", "left_anti").isEmpty()
        assert after.select(*clash).distinct().collect() == [tuple(clash)]
        kept = after
        assert name == "target_mix" or kept.count() > 0.8 * docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert tokens.count() == kept.count() and tokens.where("n_tokens = 0").count() == kept.where("text = ''").count()
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0


def test_similar_groups_of_long_texts_at_the_threshold(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(30):
        words = [f"{k}.{i}" for i in range(1200)]
        rows.append((10 * k, " ".join(words)))
        for n in (21, 22):                  # 21 single words changed: 1135 of 1261 shingles are common, just enough
            edited = list(words)
            for i in rnd.sample(range(1, 390), n):
                edited[3 * i] = f"new {n}".replace(" ", str(i))
            rows.append((10 * k + n - 20, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs, 3, 90).collect()}
    sets = {i: shingles(t, 3) for i, t in rows}
    near = lambda a, b: 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    assert all(near(k, k + 1) and not near(k, k + 2) and not near(k + 1, k + 2) for k in range(0, 300, 10))
    assert got == {i: i - 1 if i % 10 == 1 else i for i in sets}


def test_budgets_equal_a_plain_version(spark):
    """Budgets of made-up trees, with groups of weight 0 at every level."""
    rnd = random.Random(9)

    def split(leaves: dict, depth: int, budget: float, weights: dict) -> dict:
        if depth == 3:
            return {path: min(budget, size) for path, size in leaves.items()}
        groups = defaultdict(dict)
        for path, size in leaves.items():
            groups[path[:depth + 1]][path] = size
        has, given = {g: sum(x.values()) for g, x in groups.items()}, {}
        while True:                         # whoever has less than the share gives all of it
            rest, open_ = budget - sum(given.values()), [g for g in has if g not in given]
            share = {g: rest * weights.get(g, 1.0) / sum(weights.get(o, 1.0) for o in open_) for g in open_}
            short = [g for g in open_ if has[g] <= share[g]]
            if not short:
                break
            given |= {g: has[g] for g in short}
        return {p: b for g, x in groups.items() for p, b in split(x, depth + 1, (given | share)[g], weights).items()}

    for case in range(6):
        leaves = {(a, b, c): rnd.randrange(1, 900) for a in "pq" for b in "rs" for c in "tuv" if rnd.random() < 0.9}
        weights = {path[:n]: rnd.choice([0.0, 0.5, 1.0, 3.0]) for path in leaves for n in (2, 3)} | {("p",): 2.0, ("q",): float(case % 2)}
        live = {p: n for p, n in leaves.items() if all(weights.get(p[:k], 1.0) > 0 for k in (1, 2, 3))}
        total = 0.6 * sum(leaves.values())
        rows = spark.createDataFrame([(*p, n) for p, n in leaves.items()], "x string, y string, z string, size long")
        got = {tuple(r[:3]): r.budget for r in mixing.split_budget(rows, "xyz", "size", weights, F.lit(total)).select(
            "x", "y", "z", "budget").collect()}
        assert got == pytest.approx(split(live, 0, total, weights) if live else {})
        assert sum(got.values()) == pytest.approx(min(total, sum(live.values())))


def test_every_label_is_in_the_sample(spark):
    rows = [(i, f"text {i}", f"label {i % 300}" if i < 3000 else "common") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    x, y = hashed_features.sample_shares(docs, docs, "3", 80)
    assert len(set(y)) == 301 and Counter(y)["common"] == 80 and len(x) == len(y) == 3080
    assert x.times(x.rows([0]).T, [0])[0, 0] > 0 and abs(x.rows([5]).sum() - 1) < 1e-5
    fewer = Counter(hashed_features.sample_shares(docs, docs, "3", 80, total=602)[1])
    assert len(fewer) == 301 and sum(fewer.values()) == 602
