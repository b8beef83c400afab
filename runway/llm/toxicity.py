"""Toxic passages: runs of words that toxic documents use far more often than clean ones.

Each word gets a log-odds score from labelled documents. Its prior is a Dirichlet whose mean
is what is known of the word's beginning, and so on down to three letters, so that unseen forms of a
known stem count too. Passages are the maximal scoring segments of a text (Ruzzo and
Tompa), and a text's best scores follow an extreme-value law: how many segments as good
a clean text of the same length holds by chance. That number makes passages
significant, and it is what a document's score rests on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.samples import sample_of
from runway.llm.textbytes import RollingHash, mix, spans, text_slices
from runway.sources.tables import read_table

SAMPLE = 50_000  # labelled documents that the model is fitted on, about
BEGINNINGS = (3, 4, 5, 6)  # bytes of a word whose odds serve as a prior for longer ones
BITS = 20  # words and beginnings are hashed to 2**20 places
PRIOR = 5.0  # documents that a prior counts for
CAUTION = 1.0  # standard errors taken off a word's log-odds
DRIFT = 0.3  # cost of each word, so that passages end
CHANCE = 0.05  # a passage is significant if a clean text holds fewer as good ones

_LETTER = np.ones(256, bool)
_LETTER[:128] = False
_LETTER[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts, in order, with what is hashed of each text's distinct words."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray  # numbers of the words that their text uses for the first time
    places: np.ndarray  # for these: hashes of the beginnings and of the whole word, a row each


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = _LOWER[data]
    starts, ends, text = spans(_LETTER[data], offsets)
    hashes = RollingHash(data)
    _, first = np.unique(mix(hashes.of(starts, ends) + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)), return_index=True)
    first.sort()
    cuts = [np.minimum(ends[first], starts[first] + n) for n in BEGINNINGS] + [ends[first]]
    places = [(mix(hashes.of(starts[first], end) + np.uint64(k)) >> np.uint64(64 - BITS)).astype(np.int64) for k, end in enumerate(cuts)]
    return Words(starts, ends, text, first, np.stack(places))


def passages(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """Maximal scoring segments of a text, in one scan: first and last rise, and score.

    ``before`` and ``after`` hold the running total around each word that raises it.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, low, high, nearest earlier one with a lower low
    for last, (low, high) in enumerate(zip(before.tolist(), after.tolist())):
        first, near = last, len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= low:
                near = found[near][4]
            if near < 0 or found[near][3] >= high:
                break
            first, _, low, _, further = found[near]
            del found[near:]
            near = further
        found.append((first, last, low, high, near))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass
class ToxicityModel:
    counts: np.ndarray  # for each place: clean and toxic documents that hold it
    documents: np.ndarray  # clean and toxic documents learned from
    decay: float = 1.0  # chance falls with exp(-decay * score)
    segments: float = 0.0  # logarithm of the chance segments per word
    slope: float = 1.0
    level: float = 0.0

    def word_scores(self, places: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Cautious log-odds of words. ``own`` is the label of a word's document, if that was learned from: it is left out."""
        base = (self.documents[1] + 0.5) / (self.documents.sum() + 1)
        counts = self.counts[:, places].astype(float)
        counts[:, :-1] = np.maximum(counts[:, :-1] - counts[:, 1:], 0)  # a prior rests on other words with this beginning
        if own is not None:
            counts[:, -1] = np.maximum(counts[:, -1] - (own == np.array([[0], [1]])), 0)
        share = np.full(places.shape[1], base)
        for clean, toxic in counts.swapaxes(0, 1):
            toxic, clean = toxic + PRIOR * share, clean + PRIOR * (1 - share)
            share = toxic / (toxic + clean)
        odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
        return np.where(odds > 0, np.maximum(odds - CAUTION * np.sqrt(1 / toxic + 1 / clean), 0), odds)

    def found(self, words: Words, texts: int, own: np.ndarray | None = None) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """The number of words of each text, and its passages: first and last word, and score.

        A word that a text repeats tells nothing new: only its first use scores.
        """
        scores = np.full(len(words.starts), -DRIFT)
        scores[words.first] += self.word_scores(words.places, None if own is None else own[words.text[words.first]])
        total = np.concatenate(([0.0], np.cumsum(scores)))
        rises = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(words.text[rises], np.arange(texts + 1))
        lengths = np.bincount(words.text, minlength=texts).tolist()
        for i in range(texts):
            own_rises = rises[bounds[i]:bounds[i + 1]]
            yield lengths[i], [(int(own_rises[a]), int(own_rises[b]), score) for a, b, score in passages(total[own_rises], total[own_rises + 1])]

    def surprise(self, score: float, length: int) -> float:
        """Minus the logarithm of the number of segments as good that a clean text of ``length`` words holds by chance."""
        return self.decay * score - self.segments - np.log(max(length, 1))

    def evidence(self, length: int, found: list[tuple[int, int, float]]) -> float:
        """Surprise of a text's significant passages together, or of its best one."""
        each = [self.surprise(score, length) for _, _, score in found] or [self.surprise(0.0, length)]
        return max(max(each), sum(x for x in each if x > -np.log(CHANCE)))

    def calibrate(self, lengths: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the extreme-value law to the best scores of clean texts, by maximum likelihood.

        The highest hundredth is left out: labels err.
        """
        clean = (toxic == 0) & (lengths > 0)
        if not clean.any():
            return
        score, size = best[clean], lengths[clean]
        kept = score <= np.quantile(score, 0.99)
        score, size = score[kept], size[kept]
        likelihood = []
        decays = np.geomspace(0.3, 3, 100)
        for decay in decays:
            segments = -np.log(np.mean(size * np.exp(-decay * score)))
            reduced = decay * score - np.log(size) - segments
            likelihood.append(len(score) * np.log(decay) - np.sum(reduced + np.exp(-reduced)))
        self.decay = float(decays[int(np.argmax(likelihood))])
        self.segments = float(-np.log(np.mean(size * np.exp(-self.decay * score))))

    def weigh(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of labels on evidence (bounded, so that single texts don't decide)."""
        x = np.stack([np.clip(evidence, -10, 20), np.ones(len(evidence))])
        weight = np.array([1.0, -3.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-weight @ x))
            step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (toxic - p) - 1e-3 * (weight - [1.0, -3.0]))
            weight = weight + np.clip(step, -1, 1)
        self.slope, self.level = max(float(weight[0]), 1e-3), float(weight[1])

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * min(max(evidence, -10), 20) + self.level))))


def document_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many clean and toxic documents of (text, toxic) hold each hashed place, and how many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            documents += np.bincount(toxic, minlength=2)
            for first, end, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets)
                text = words.text[words.first]
                for level in words.places:
                    held = np.unique((text << BITS) + level)  # once for each document
                    np.add.at(counts, (toxic[first:end][held >> BITS], held & ((1 << BITS) - 1)), 1)
        at = np.flatnonzero(counts.any(0))
        for a, b, c in ((at, counts[0, at], counts[1, at]), ([-1], documents[:1], documents[1:])):
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b), pa.array(c)], ["place", "clean", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "place bigint, clean bigint, toxic bigint").groupBy("place").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    place, clean, toxic = (rows.column(i).to_numpy() for i in range(3))
    counts, documents = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
    learned = place >= 0
    counts[:, place[learned]] = clean[learned], toxic[learned]
    documents[:] = clean[~learned].sum(), toxic[~learned].sum()
    return counts, documents


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from about ``sample`` documents whose label (doc_id, toxic) is 0 or 1.

    The driver gets a table of fixed size and three numbers for each sampled document. The
    document that is judged is left out of the counts when the scores are calibrated.
    Without labels every document scores the same, below one half.
    """
    spark = documents.sparkSession
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sample_of(known, "doc_id", sample))  # as many rows as ``sample`` says, about
    learned = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("bigint").alias("toxic"))
    model = ToxicityModel(*document_counts(learned))
    if not model.documents.all():
        model.slope, model.level = 0.0, -3.0
        return model
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(0)):
                found = list(shared.value.found(words_of(data, offsets), end - first, toxic[first:end]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in found], pa.int64()), pa.array([[s for _, _, s in own] for _, own in found], pa.list_(pa.float64())),
                     pa.array(toxic[first:end])], ["length", "scores", "toxic"])

    # Only scores that can matter: a text's best, and those near it.
    near = F.slice(F.sort_array("scores", False), 1, 50)
    judged = learned.mapInArrow(run, "length bigint, scores array<double>, toxic bigint").select("length", near.alias("scores"), "toxic").collect()
    length, toxic = np.array([r.length for r in judged]), np.array([r.toxic for r in judged])
    model.calibrate(length, np.array([max(r.scores, default=0.0) for r in judged]), toxic)
    model.weigh(np.array([model.evidence(r.length, [(0, 0, s) for s in r.scores]) for r in judged]), toxic)
    return model


def judged(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's score (0 to 1) and significant toxic passages.

    Returns doc_id, score and passages: start and end (bytes of the text in UTF-8), text and chance (segments as
    good that a clean text of this length holds). A text is judged by itself: equal texts get equal
    scores; null counts as empty, and an empty text gets the score of a text without any passage. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: 8 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("chance", pa.float64())]))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                words, scores, spotted = words_of(data, offsets), [], []
                for i, (length, found) in enumerate(known.found(words, end - first)):
                    scores.append(known.score(known.evidence(length, found)))
                    own = []
                    for a, b, score in found:
                        chance = float(np.exp(-known.surprise(score, length)))
                        if chance < CHANCE:
                            start, stop = int(words.starts[a]), int(words.ends[b])
                            own.append({"start": start - int(offsets[i]), "end": stop - int(offsets[i]), "text": data[start:stop].tobytes().decode(), "chance": chance})
                    spotted.append(own)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(scores, pa.float64()), pa.array(spotted, kind)],
                                                 ["doc_id", "score", "passages"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, passages array<struct<start: bigint, end: bigint, text: string, chance: double>>")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages, learned from the labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return judged(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
