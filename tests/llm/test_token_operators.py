"""Token files, tokenizer alignment and periodic runs against brute-force versions.  All
texts are made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from forecourt.config import scratch_path
from forecourt.llm import alignment, byte_bpe, periodic_runs, queries, token_files
from test_corpus_operators import SCHEMA, WORD, made_up_texts

ODD = ["x <|endoftext|> y", "a<|endoftext|>b. c", "ΑΣ. ÉÉ ́a İ", "don't.stop 'em?!", "a  b\n\n c ", "▁ <s> <0x41>"]


@pytest.fixture(scope="module")
def texts():
    return {5 * i - 20: t for i, t in enumerate([*made_up_texts(), *ODD])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None, None, "clash", 1) for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def vocabulary(name: str) -> str:
    return byte_bpe.vocabulary_path(name=name)


def test_token_files_hold_every_document_in_order(spark, docs, texts):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want, start = {}, 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        want[doc] = (start, len(ids), ids)
        start += len(ids)
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, tokenizer.to_str(), path)
    rows = token_files.read_tokens(spark, path)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids) for r in rows.collect()} == want

    for first, end in [(0, 1), (700, 701), (100, 5000), (start - 1, None), (start, None), (None, 3)]:
        got = {r.doc_id for r in token_files.read_tokens(spark, path, first, end).collect()}
        assert got == {d for d, (s, n, _) in want.items() if s < (end or start) and s + n > (first or 0)}

    files = [pq.ParquetFile(f) for f in glob.glob(f"{path.removeprefix('file:')}/documents/*.parquet")]
    for file in files:
        columns = [file.metadata.row_group(0).column(i) for i in range(file.metadata.num_columns)]
        kinds = {c.path_in_schema: c for c in columns}
        assert "RLE_DICTIONARY" in kinds["ids.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in kinds["doc_id"].encodings and all(c.has_offset_index for c in columns)


def test_token_files_of_odd_tables(spark, docs):
    tokenizer = open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read()
    empty, twice = scratch_path(spark, "tokens"), scratch_path(spark, "tokens")
    token_files.write_tokens(docs.limit(0), tokenizer, empty)
    assert token_files.read_tokens(spark, empty).count() == 0 == token_files.read_tokens(spark, empty, 1, 9).count()
    rows = spark.createDataFrame([(None, "b"), (1, "a"), (1, "a"), (1, None)], "doc_id long, text string")
    token_files.write_tokens(rows, tokenizer, twice)
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.read_tokens(spark, twice).collect())
    assert got[0] == (0, None, 2) and len(got) == 4 and sum(r[2] for r in got) == 7


def test_aligned_tokens_and_their_counts(spark, docs, texts, monkeypatch):
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    pieces = open(vocabulary("piece_bpe_32k.model"), "rb").read()
    second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    of = {rank: token for token, rank in ranks.items()}

    links, want = {}, {}
    for doc, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(parts) != b"".join(of[i] for i in a) or not text:
            a, b, parts = [], [], []
        owner = [[i for i, x in enumerate(side) for _ in x] for side in ([of[i] for i in a], parts)]
        links[doc] = [(a[i], b[j]) for i, j in sorted(set(zip(*owner)))]
        groups, begun = [], ([], [])
        for k, both in enumerate(zip(*owner)):
            for side, i in enumerate(both):
                begun[side].extend([i] if i not in begun[side] else [])
            if k + 1 == len(owner[0]) or all(o[k] != o[k + 1] for o in owner):
                groups.append("|".join(",".join(str(ids[i]) for i in at) for ids, at in zip((a, b), begun)))
                begun = ([], [])
        want[doc] = (len(a), len(b), len(groups), len(links[doc]), ";".join(groups))
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = {d: (*row, sum(count[p] == best[p[0]] for p in links[d]), sum(count[p] for p in links[d])) for d, row in want.items()}

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    for entries in (alignment.BLOCK_ENTRIES, 50):
        monkeypatch.setattr(alignment, "BLOCK_ENTRIES", entries)
        monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", 1 << 16 if entries > 50 else 3)
        rows = alignment.align_tokens(docs, ranks, pieces)
        assert rows.columns == columns and {r[0]: tuple(r[1:]) for r in rows.collect()} == want
    assert alignment.align_tokens(docs.limit(0), ranks, pieces).count() == 0


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """By definition: every period, every stretch, without stretches of a smaller period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            part = words[at:at + length]
            if length >= max(6, 4 * q) and not any(part[k:] == part[:-k] for k in range(1, q)):
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark, texts):
    rnd = random.Random(7)
    rows = {i: t for i, t in texts.items() if len(t or "") < 5000}
    for i in range(1000, 1400):
        letters = ["a", "b"] if i % 2 else [f"w{k}é" for k in range(40)]
        pattern = rnd.choices(letters, k=rnd.randrange(1, 14))
        words = rnd.choices(letters, k=rnd.randrange(30)) + pattern * rnd.randrange(8) + rnd.choices(letters, k=9)
        rows[i] = rnd.choice([" ", "\n", " \t"]).join(words)
    rows[2000] = "one two three " * 3000
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in rows.items()], "doc_id long, text string, runs_ long")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, carry=["runs_"]).collect()}
    digests = {r.doc_id: r for r in queries.strongest_runs(docs).collect()}
    assert set(got) == set(digests) == set(rows)
    for doc, text in rows.items():
        words = WORD.findall(text or "")
        runs = runs_of(words) if doc != 2000 else [(0, 9000, 3)]
        kept = " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))
        assert ([tuple(r) for r in got[doc].runs], got[doc].text, got[doc].n_words) == (runs, kept, len(words))
        assert got[doc].runs_ == doc % 3
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        digest = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert tuple(digests[doc]) == (doc, len(runs), *best, best[1] and 1000 * best[1] // best[2], digest,
                                       hashlib.sha256(kept.encode()).hexdigest())
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_queries_over_token_files(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(queries, "documents", lambda spark, root: docs)
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for r in queries.document_token_files(spark, "").collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
    for r in queries.aligned_tokenizers(spark, "").collect():
        assert (len(r.groups_sha256) == 64) == (r.n_groups > 0)
