"""Byte-level BPE encoding and decoding of whole texts, equal to the ``tokenizers`` library.

Merges are found with a segment tree over the ranks of adjacent symbol pairs: the root
holds the leftmost pair of lowest rank; merging it changes three leaves, whose paths to
the root are recomputed. This repeats until no pair can be merged. Words of similar
length are merged together, one numpy row each, and each distinct word only once per
worker cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from runway.llm.textbytes import text_slices
from runway.sources.tables import read_table

# The split pattern of byte-level BPE: contractions, words, numbers, other signs, blanks.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of Latin characters alone, with the classes written out: 4 times as fast.
OTHER_LETTERS = re.compile("[^\0-\u024f]")
LATIN_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?[^\t-\r \x85\xa0A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
CACHED_WORDS = 600_000
_NONE = np.int64(1) << np.int64(62)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def words_of(text: str) -> list[str]:
    """The text cut into the words that are encoded one by one."""
    return (WORDS if OTHER_LETTERS.search(text) else LATIN_WORDS).findall(text)


class ByteBpe:
    """Encoder and decoder built from the text of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, characters = spec["model"]["vocab"], byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.first = np.array([vocab[c] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.cache: dict[str, bytes] = {}

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of a pair as one sortable number."""
        key = left << 32 | right
        i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[i] == key) & (right >= 0), self.ranks[i] * width + at, _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of symbol ids (-1: none) to the end; merged-away places become -1."""
        rows, width = symbols.shape
        places = np.arange(width)
        symbols = np.hstack([symbols, np.full((rows, 1), -1)])
        tree = np.full((rows, 2 * width), _NONE)
        tree[:, width:] = self._leaf(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < _NONE)
        # One-dimensional views: place p of row r is r * (width + 1) + p, node n is r * 2 * width + n.
        flat, nodes_of = symbols.reshape(-1), tree.reshape(-1)
        following = np.tile(np.arange(1, width + 2), rows)
        leading = np.tile(np.arange(-1, width), rows)
        while len(row):
            start, root = row * (width + 1), row * 2 * width
            rank, at = np.divmod(nodes_of[root + 1], width)
            right = following[start + at]
            after, before = following[start + right], leading[start + at]
            new = self.merged[rank]
            flat[start + at], flat[start + right] = new, -1
            following[start + at], leading[start + after] = after, at
            leaf = self._leaf(new, flat[start + after], at, width)
            alone = before < 0
            before = np.where(alone, at, before)
            earlier = np.where(alone, leaf, self._leaf(flat[start + before], new, before, width))
            nodes = root + width
            nodes_of[nodes + right], nodes_of[nodes + at], nodes_of[nodes + before] = _NONE, leaf, earlier
            paths = np.stack([at, right, before]) + width
            for _ in range(width.bit_length() - 1):
                paths >>= 1
                child = root + 2 * paths
                nodes_of[root + paths] = np.minimum(nodes_of[child], nodes_of[child + 1])
            row = row[nodes_of[root + 1] < _NONE]
        return symbols[:, :-1]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            step = max(1, (1 << 19) // width)
            for part in (chosen[i:i + step] for i in range(0, len(chosen), step)):
                data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
                symbols = np.full((len(part), width), -1)
                symbols[np.arange(width) < sizes[part, None]] = self.first[data]
                symbols = self._merge(symbols)
                left = symbols >= 0
                ids = symbols[left].astype("<u4").tobytes()
                ends = np.cumsum(left.sum(1)) * 4
                for i, a, b in zip(part.tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[i] = ids[a:b]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = []
        for text in texts:
            if self.split is None or not any(s in text for s in self.special):
                split.append(words_of(text))
            else:
                split.append([w for part in self.split.split(text) for w in ([part] if part in self.special else words_of(part))])
        found = set().union(*split)
        if len(self.cache) + len(found) > CACHED_WORDS:
            self.cache = {}
        known = self.cache
        new = [w for w in found if w not in known]
        known.update(zip(new, self.encode_words([w.encode() for w in new])))
        for token, i in self.special.items():
            known[token] = i.to_bytes(4, "little")
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def bpe_of(definition: str) -> ByteBpe:
    """One encoder per worker process and tokenizer, so its word cache is kept between tasks."""
    return ByteBpe(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Text of the tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded_texts(column: pa.Array, bpe: ByteBpe, limit: int = 1 << 20) -> Iterator[tuple[int, bytes]]:
    """Row number and ids of every text of an Arrow column; null is empty."""
    for first, end, data, offsets in text_slices(column, limit):
        texts = column.slice(first, end - first).to_pylist()
        for i, ids in enumerate(bpe.encode([t or "" for t in texts])):
            yield first + i, ids


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text). Null and empty texts have no tokens. Each row
    is handled by itself, so repeated rows and ids give a row each; other columns are
    not read. No shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # a vocabulary: fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(shared.value)
        decimal = [str(i) for i in range(len(bpe.token_bytes))]
        for batch in batches:
            counts, coded, decoded = [], [], []
            for _, ids in encoded_texts(batch.column(1), bpe):
                ids = np.frombuffer(ids, "<u4").tolist()
                counts.append(len(ids))
                coded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of every document."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_definition())
