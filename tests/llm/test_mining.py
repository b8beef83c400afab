"""Clusters, collocations and toxic passages against plain versions of their definitions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runway.llm import clustering, toxicity
from runway.llm.samples import sample_of

DOCUMENTS = "doc_id bigint, text string, lang string, uses bigint, phrase string"


def plain_clusters(vectors, clusters, rounds):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = defaultdict(list)
        for v in whole.values():
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centroids)]
    placed = {i: nearest(v) for i, v in whole.items()}
    inertia = Counter()
    for d, k in placed.values():
        inertia[k] += d
    return {i: (k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in placed.items()}


def test_clusters(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) + i % 5 for _ in range(64)]) for i in range(120)]
    rows += [(200, rows[7][1]), (201, rows[7][1]), (202, None), (203, []), (204, [0.0] * 63), (205, [0.0] * 65),
             (206, [None] + [0.0] * 63), (207, [float("nan")] + [0.0] * 63), (208, [float("inf")] + [0.0] * 63), (209, [-0.0] * 64)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, cluster string, near int").repartition(3)
    for clusters in (16, 3):
        got = {r.vec_id: tuple(r)[1:] for r in clustering.clustered(table, clusters).collect()}
        assert got == plain_clusters(rows, clusters, 3)
    few = table.where("vec_id < 2")
    assert clustering.clustered(few).agg(F.sum("distance")).first()[0] == 0
    assert clustering.clustered(table.where("vec_id < 0")).count() == 0
    assert clustering.clustered(few.union(few)).count() == 4


def plain_collocations(rows, longest, minimum, top):
    uses, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                for k in range(len(words) - n + 1):
                    uses[lang][tuple(words[k:k + n])] += 1
    result = []
    for lang, known in uses.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= minimum}
        inside = {p[k:k + n] for p, a in frequent.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if a >= known[p[k:k + n]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def made_up_prose(rng, n):
    parts = ["new york", "New York City", "of the", "in the middle of the", "a", "é b", "w", "x y", "the", "b\tc"]
    return "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "  ", ". ", ", ", "\n"]) for _ in range(n))


def plain_passages(scores):
    """Maximal scoring segments by their definition: the best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return plain_passages(scores[:a]) + [(a, b - 1, best[0])] + [(x + b, y + b, s) for x, y, s in plain_passages(scores[b:])]


def test_passages_are_the_maximal_scoring_segments():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-7, -5, -3, -2, 2.5, 3.25, 4.125, 6.0625]) + rng.randrange(1000) / 2**16 for _ in range(rng.randrange(14))]
        total = np.concatenate(([0.0], np.cumsum(scores)))
        rises = np.flatnonzero(np.array(scores) > 0)
        got = [(int(rises[a]), int(rises[b]), s) for a, b, s in toxicity.passages(total[rises], total[rises + 1])]
        assert got == plain_passages(scores)


@pytest.fixture(scope="module")
def made_up_insults(spark):
    """Invented prose; toxic documents hold two or more of some invented insults in every 40 words."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(900):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(20, 200))], int(i % 7 == 0)
        for _ in range(2 + len(text) // 40 if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["zonkhead", "Zonkling", "zonkface", "grubber", "GRUBBERS"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_toxicity_of_held_out_documents(spark, made_up_insults):
    odd = [(1_000, None, None), (1_001, "", None), (1_002, "zonkhead " * 3, None), (1_003, "... 日本", None), (0, made_up_insults[0][1], None)]
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t, _ in made_up_insults + odd], "doc_id bigint, text string, toxic string, score int").repartition(3)
    labels = spark.createDataFrame([(i, y if i % 50 else None) for i, _, y in made_up_insults if i % 3], "doc_id bigint, toxic int")
    model = toxicity.fit(documents, labels)
    rows = toxicity.judged(documents, model).collect()
    assert len(rows) == len(made_up_insults) + len(odd)
    found = {r.doc_id: r for r in rows}
    unseen = [(found[i].score >= 0.5) == y for i, _, y in made_up_insults if i % 3 == 0]
    assert sum(unseen) / len(unseen) > 0.97
    assert found[1_000].score == found[1_001].score < 0.5 and all(0 <= r.score <= 1 for r in rows)
    for i, text, _ in made_up_insults:
        for p in found[i].passages:
            assert text.encode()[p.start:p.end].decode() == p.text
    assert any("zonk" in p.text for p in found[7].passages)


def test_toxicity_without_labels_or_documents(spark, made_up_insults):
    documents = spark.createDataFrame([(i, t) for i, t, _ in made_up_insults[:20]], "doc_id bigint, text string")
    nothing = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score < 0.5 for r in toxicity.judged(documents, toxicity.fit(documents, nothing)).collect()} == {True}
    assert toxicity.judged(documents.where("doc_id < 0"), toxicity.fit(documents.where("doc_id < 0"), nothing)).count() == 0


def test_samples_are_bounded_and_whole_when_small(spark):
    rows = spark.range(20_000)
    assert sample_of(rows, "id", 20_000).count() == 20_000
    assert sample_of(rows, "id", 1_000).count() == pytest.approx(1_000, rel=0.2)
