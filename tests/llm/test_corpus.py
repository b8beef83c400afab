"""Each corpus operator against a plain version of the same definition, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runway.llm import archives, byte_bpe, exact_dedup, language_id, near_dedup, ngram_scores, packing, quality, repeats, sharding
from runway.llm.suffix_array import maximal_repeats

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Prose-like rows with copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts: list[str | None] = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)]
    texts += [texts[3], texts[3], " " + texts[3] + "\n", texts[3].upper()]
    base = prose(200).split()
    for _ in range(8):
        edited = list(base)
        edited[rng.randrange(200)] = "edited"
        texts.append(" ".join(edited))
    return texts + [None, "", " \t\n", "one", "One", "one two three", "é" * 70 + "x", "日本語のテキスト", "<|endoftext|> # & 12", "a" * 3000,
                    "\n".join(["same line here"] * 9), prose(6000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where(F.lit(False))


def as_dict(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_exact_copies(documents, texts, empty):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, p in plain.items():
        groups[p].append(i)
    keep = {i: min(g, key=lambda j: (-len(texts[j] or ""), j)) for g in groups.values() for i in g}
    assert as_dict(exact_dedup.exact_copies(documents)) == {
        i: (keep[i], len(groups[p]), keep[i] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in plain.items()}
    assert exact_dedup.exact_copies(empty).count() == 0
    doubled = exact_dedup.without_copies(documents.union(documents))
    assert sorted(r.doc_id for r in doubled.collect()) == sorted(set(keep.values()))


def test_near_duplicates(documents, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert as_dict(near_dedup.near_duplicates(documents)) == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def plain_repeats(texts):
    seen, want = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                covered[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        rest = bytes(b for b, c in zip(data, covered) if not c)
        want[i] = (len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(rest).hexdigest())
    return want


def test_repeated_bytes(documents, texts, empty):
    assert as_dict(repeats.repeated_bytes(documents)) == plain_repeats(texts)
    assert repeats.repeated_bytes(empty).count() == 0


def test_no_suffix_array_holds_a_passage_of_very_many_documents(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 600)
    in_arrays, by_arrays = [], repeats.repeats_by_arrays

    def watched(documents, wanted, length):
        in_arrays.extend(r.bytes for r in wanted.groupBy("key").agg(F.sum("size").alias("bytes")).collect())
        return by_arrays(documents, wanted, length)

    monkeypatch.setattr(repeats, "repeats_by_arrays", watched)
    assert as_dict(repeats.repeated_bytes(documents)) == plain_repeats(texts)
    assert in_arrays and max(in_arrays) <= 600


def test_maximal_repeats():
    rng = random.Random(3)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 30))) for _ in range(8)]
    places = defaultdict(set)
    for s, text in enumerate(strings):
        for a in range(len(text)):
            for b in range(a + 3, len(text) + 1):
                places[text[a:b]].add((s, a))
    want = set()
    for text, found in places.items():
        left = {strings[s][a - 1] if a else ("start", s, a) for s, a in found}
        right = {strings[s][a + len(text)] if a + len(text) < len(strings[s]) else ("end", s, a) for s, a in found}
        ends = {r for r in right if not isinstance(r, tuple)}
        if len(found) > 1 and len(left) > 1 and (len(ends) != 1 or len(right) > 1):
            want.add((len(text), frozenset(found)))
    got = {(n, frozenset(zip(s.tolist(), a.tolist()))) for n, s, a in maximal_repeats(strings, 3)}
    assert got == want


def test_token_round_trip(documents, texts, empty):
    definition = byte_bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    want = {}
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want[i] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert as_dict(byte_bpe.round_trip(documents, definition)) == want
    assert byte_bpe.round_trip(empty, definition).count() == 0


def test_packing(documents, texts):
    definition = byte_bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.packed(documents, definition).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.WINDOW


def test_shards(documents, texts, empty):
    definition = byte_bpe.tokenizer_definition()
    rows = sharding.sharded(documents, definition, 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_shard = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        by_shard[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.sharded(empty, definition).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equal_texts_share_a_shard_and_shards_are_even(spark, data_root, size):
    table = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    placed = sharding.sharded(table, byte_bpe.tokenizer_definition()).join(table.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id").collect()
    shard, groups = sum(r.size for r in placed) / sharding.SHARDS, defaultdict(list)
    for r in placed:
        groups[r.text].append(r)
    assert all(len({r.shard for r in g}) == 1 for g in groups.values() if sum(r.size for r in g) <= shard)
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += r.size
    largest = max(sum(r.size for r in g) for g in groups.values())
    assert max(sizes.values()) <= max(largest, 1.1 * shard)


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "copy " * 50) for i in range(300)] + [(1_000 + i, f"text {i} " * 40) for i in range(400)]
    placed = sharding.sharded(spark.createDataFrame(rows, "doc_id bigint, text string"), byte_bpe.tokenizer_definition(), 10).collect()
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += r.size
    assert len(sizes) == 10 and max(sizes.values()) < 1.3 * sum(sizes.values()) / 10


def test_language_of_held_out_documents(spark, sf_mid, documents, empty):
    table = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language_id.document_languages(spark, sf_mid).join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language_id.fit(documents)
    unknown = {r.doc_id for r in language_id.classify(documents, model).where("lang_pred = 'und'").collect()}
    assert unknown == {r.doc_id for r in documents.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).collect()}
    assert {r.lang_pred for r in language_id.classify(documents, language_id.fit(empty)).collect()} == {"und"}


def test_repetition(documents, texts):
    got = {r.doc_id: r for r in quality.repetition(documents).collect()}
    for i, t in texts.items():
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_ngram_scores(documents, texts, empty):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    single = Counter(w for ws in words.values() for w in ws)
    pairs = Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    total = sum(single.values())
    got = as_dict(ngram_scores.scores(documents))
    for i, ws in words.items():
        own, score = Counter(zip(ws, ws[1:])), 0.0
        for k, w in enumerate(ws):
            elsewhere = pairs[ws[k - 1], w] - own[ws[k - 1], w] if k else 0
            score += math.log(elsewhere / single[ws[k - 1]] if elsewhere else (0.4 if k else 1) * single[w] / total)
        assert got[i][0] == len(ws) and got[i][1] == pytest.approx(score)
    assert ngram_scores.scores(empty).count() == 0


def test_rare_words_are_counted_in_a_large_corpus(spark):
    rare, filler = "seldom heard words", " ".join(["common"] * 420_000)
    rows = [(1, rare), (2, rare), (3, "seldom alone"), (4, filler), (5, filler)]
    got = as_dict(ngram_scores.scores(spark.createDataFrame(rows, "doc_id bigint, text string")))
    total = 2 * 420_000 + 8
    assert got[1][1] == pytest.approx(math.log(3 / total) + math.log(1 / 3) + math.log(1 / 2))
    assert got[3][1] == pytest.approx(math.log(3 / total) + math.log(0.4 * 1 / total))


def test_archives(spark, scratch):
    rows = [(5, "http://a.example/x", "<p>é</p>"), (2, "https://www.a.example/x", "<p>é</p>"), (9, None, None), (4, "b c", ""),
            (7, "http://z.example/", "WARC/1.1\r\n\r\nbody\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    got = archives.archived(pages, F.timestamp_seconds("page_id"), f"{scratch}/warc").orderBy("key_range", "range_position").collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    kinds = {5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 4), 4: ("response", None), 7: ("response", None)}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len((h or "").encode()), digest(h), *kinds[i]) for i, _, h in rows}
    assert [(r.url_key, r.captured) for r in got] == sorted((r.url_key, r.captured) for r in got)


def test_loser_tree():
    rng = random.Random(5)
    for runs in range(8):
        lists = [sorted((rng.randrange(9), k) for k in range(rng.randrange(6))) for _ in range(runs)]
        assert [x[0] for x in archives.merged(lists)] == [x[0] for x in heapq.merge(*lists)]


def test_stages_accept_columns_named_like_helpers(spark, texts):
    names = ["digest", "Other_ID", "other_digest", "dropped", "covered", "owner", "rejected", "kept", "spans"]
    rows = [(i, t, "en" if i % 3 else None, *range(len(names))) for i, t in texts.items() if len(t or "") < 3_000]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, " + ", ".join(f"{n} int" for n in names))
    plain = docs.select("doc_id", "text", "lang")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with_names, without = stage(spark, docs, ""), stage(spark, plain, "")
        assert with_names.columns == docs.columns
        assert sorted(r.doc_id for r in with_names.collect()) == sorted(r.doc_id for r in without.collect()), name


def test_pipeline_stages(spark, documents, empty):
    for start in (documents, empty):
        docs = start
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, "")
            if name != "packing":
                assert kept.columns == documents.columns
            docs = corpus_pipeline.materialize(kept, "stage")
        assert (docs.count() > 0) == (start is documents)
