"""BPE encoding and decoding with vocabularies that mark word ends.

A segment tree holds the ranks of all adjacent pairs of a word.  Its root is
the leftmost pair of lowest rank; merging it changes three leaves and their
ancestors, so a word of n letters takes n log n steps, however long it is.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.encoding import safe_parts
from webdigest.llm.texts import text_udf, with_text_results, without

_NONE = 1 << 62
_SPACE = re.compile(r"[\t-\r ]+")
# How printable ASCII text in lower case splits into words; the library splits the rest.
_PRINTABLE, _ASCII_WORD = re.compile("[!-~]+"), re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
# Characters encoded together, letters of a word whose tree stands in a matrix with others, and characters remembered.
_STRETCH, _SHORT, _REMEMBERED = 1 << 20, 64, 1 << 22

_codecs: dict[str, WordBPE] = {}


class PairTree:
    """A segment tree of minimums over the adjacent pairs of a word; a pair is ``rank << 32 | position``."""

    def __init__(self, pairs: list[int]):
        self.first_leaf = 1 << max(0, len(pairs) - 1).bit_length()
        self.nodes = [_NONE] * self.first_leaf + pairs + [_NONE] * (self.first_leaf - len(pairs))
        for i in range(self.first_leaf - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def lowest(self) -> int:
        return self.nodes[1]

    def put(self, position: int, pair: int) -> None:
        nodes, i = self.nodes, self.first_leaf + position
        nodes[i] = pair
        while i > 1:
            i >>= 1
            low = min(nodes[2 * i], nodes[2 * i + 1])
            if nodes[i] == low:
                break
            nodes[i] = low


class WordBPE:
    """The encoder of a tokenizer file whose BPE model has an end-of-word suffix.

    The file's own normalizer and splitting rules run in the tokenizers
    library; merging and decoding are done here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            parsed = json.load(f)
        library, model = Tokenizer.from_str(json.dumps(parsed)), parsed["model"]
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.is_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in chain(vocabulary.items(), self.special.items())}
        # Ids of single letters by code point: inside a word, and at its end.
        letters = [t for t in vocabulary if len(t) == 1 and t + suffix in vocabulary]
        self.inner, self.final = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for t in letters:
            self.inner[ord(t)], self.final[ord(t)] = vocabulary[t], vocabulary[t + suffix]
        # Pairs of ids in order, with the rank of each; and what the pair of each rank merges to.
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in model["merges"]])
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in model["merges"]])
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        self.known: dict[str, tuple[int, bytes, bytes]] = {}
        self.remembered = 0

    def letters(self, words: list[str]) -> np.ndarray:
        """The ids that words start from, end to end."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids, ends = self.inner[codes], np.cumsum([len(w) for w in words]) - 1
        ids[ends] = self.final[codes[ends]]
        return ids

    def merge(self, word: str) -> list[int]:
        """Ids of one word of any length: the leftmost pair of lowest rank merges until none can."""
        ids = self.letters([word]).tolist()
        n, rank_of, merged = len(ids), self.rank_of, self.merged.tolist()

        def pair(i: int, j: int) -> int:
            rank = rank_of.get(ids[i] << 32 | ids[j]) if i >= 0 and j < n else None
            return _NONE if rank is None else rank << 32 | i

        tree = PairTree([pair(i, i + 1) for i in range(n)])
        before, after = list(range(-1, n)), list(range(1, n + 2))
        while (low := tree.lowest()) != _NONE:
            i = low & 0xFFFFFFFF
            j = after[i]
            ids[i], ids[j] = merged[low >> 32], -1
            after[i] = after[j]
            before[after[i]] = i
            tree.put(j, _NONE)
            tree.put(i, pair(i, after[i]))
            if before[i] >= 0:
                tree.put(before[i], pair(before[i], i))
        return [i for i in ids if i >= 0]

    def merge_alike(self, words: list[str], leaves: int) -> list[list[int]]:
        """``merge`` for many words of up to ``leaves`` letters at once: a tree in each row of a matrix."""
        count, width = len(words), leaves + 2
        # Column 0 stands before each word; letters follow from column 1 on.
        ids = np.full((count, width), -1)
        columns = np.arange(1, leaves + 1)
        ids[:, 1:-1][columns <= np.array([len(w) for w in words])[:, None]] = self.letters(words)
        ids = ids.ravel()
        before, after = np.tile(np.arange(-1, width - 1), count), np.tile(np.arange(1, width + 1), count)

        def pair(rows: np.ndarray, i: np.ndarray) -> np.ndarray:
            j = np.minimum(after[rows * width + i], width - 1)
            left, right = ids[rows * width + i], ids[rows * width + j]
            wanted = left << 32 | right
            at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
            found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
            return np.where(found, self.ranks[at] << 32 | i, _NONE)

        nodes = np.full((count, 2 * leaves), _NONE)
        nodes[:, leaves:] = pair(np.repeat(np.arange(count), leaves), np.tile(columns, count)).reshape(count, leaves)
        size = leaves
        while size > 1:
            size //= 2
            nodes[:, size : 2 * size] = np.minimum(nodes[:, 2 * size : 4 * size : 2], nodes[:, 2 * size + 1 : 4 * size : 2])
        nodes = nodes.ravel()
        rows = np.arange(count)
        while True:
            low = nodes[rows * 2 * leaves + 1]
            rows, low = rows[low != _NONE], low[low != _NONE]
            if not len(rows):
                break
            at, i = rows * width, low & 0xFFFFFFFF
            j = after[at + i]
            ids[at + i], ids[at + j] = self.merged[low >> 32], -1
            after[at + i] = k = after[at + j]
            before[at + np.minimum(k, width - 1)] = i
            # The pairs that start at the merged letter, at the one before it, and at the one that is gone.
            three, places = np.tile(rows, 3), np.concatenate([i, np.maximum(before[at + i], 1), j])
            node = three * 2 * leaves
            place = leaves + places - 1
            nodes[node + place] = pair(three, places)
            while place[0] > 1:
                place = place >> 1
                nodes[node + place] = np.minimum(nodes[node + 2 * place], nodes[node + 2 * place + 1])
        table = ids.reshape(count, width)
        kept = table >= 0
        flat, ends = table[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def merge_all(self, words: set[str]) -> dict[str, list[int]]:
        """The ids of each word."""
        alike, out = defaultdict(list), {}
        for word in words:
            alike[max(2, 1 << (len(word) - 1).bit_length())].append(word)
        for leaves, some in alike.items():
            step = max(1, (1 << 18) // leaves)
            for i in range(0, len(some), step):
                part = some[i : i + step]
                out.update(zip(part, self.merge_alike(part, leaves) if leaves <= _SHORT else map(self.merge, part)))
        return out

    def learn(self, pieces: set[str]) -> None:
        """Remembers token count, ids and decoded text of these pieces without blanks."""
        words = {p: _ASCII_WORD.findall(p) if _PRINTABLE.fullmatch(p) else [w for w, _ in self.split(p)] for p in pieces}
        ids = self.merge_all({w for some in words.values() for w in some})
        self.known.update({p: self._packed([i for w in some for i in ids[w]]) for p, some in words.items()})
        self.remembered += sum(map(len, pieces))

    def _packed(self, ids: list[int]) -> tuple[int, bytes, bytes]:
        return len(ids), np.array(ids, "<u4").tobytes(), self.decode(ids).encode()

    def _pieces(self, text: str) -> Iterator[str]:
        """The normalized text, cut at blanks; special tokens keep a blank in front."""
        for i, part in enumerate(self.is_special.split(text) if self.is_special else [text]):
            if i % 2:
                yield " " + part
            else:
                # The library lower-cases letter by letter, which differs from Python's way beyond ASCII.
                plain = _SPACE.sub(" ", part).lower() if part.isascii() else self.normalize(part)
                yield from filter(None, plain.split(" "))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, bytes, bytes]]]]:
        """The number of a text, and count, ids and decoded text of each of its pieces; long texts come in parts."""

        def ready(held: list[tuple[int, list[str]]]):
            if self.remembered > _REMEMBERED or not self.known:
                self.known = {" " + t: self._packed([i]) for t, i in self.special.items()}
                self.remembered = 0
            self.learn({p for _, pieces in held for p in pieces if p not in self.known})
            for i, pieces in held:
                yield i, [self.known[p] for p in pieces]

        held, size = [], 0
        for i, text in enumerate(texts):
            # No word goes across white space.
            for part in safe_parts(text.as_py(), _STRETCH):
                held.append((i, list(self._pieces(part))))
                size += len(part)
                if size >= _STRETCH:
                    yield from ready(held)
                    held, size = [], 0
        yield from ready(held)

    def decode(self, ids) -> str:
        """The tokens of the ids, joined by blanks; ids that the file lacks stand for nothing."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


def load_codec(path: str) -> WordBPE:
    """The codec of a tokenizer file, loaded once a process."""
    if path not in _codecs:
        _codecs[path] = WordBPE(path)
    return _codecs[path]


def _shared(docs: DataFrame, tokenizer_file: str):
    """A function that finds the codec on executors, which get a copy of the file."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    return lambda: load_codec(SparkFiles.get(name))


def encode_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the tokens of each whole text.

    Null and empty texts have none.  A column named ``ids`` gives way.
    """
    codec = _shared(docs, tokenizer_file)

    def run(texts: pa.Array):
        packed = [b""] * len(texts)
        for i, pieces in codec().encode(texts):
            packed[i] += b"".join([p[1] for p in pieces])
        found = [np.frombuffer(p, "<u4").astype(np.int32) for p in packed]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))]

    return with_text_results(docs, text_udf(run, "ids array<int>"), "ids array<int>")


def decode_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``decoded``, the tokens that its ``ids`` stand for, joined by blanks; null ids stand for none."""
    codec = _shared(docs, tokenizer_file)

    def run(ids: pa.Array) -> pa.Array:
        return pa.array([codec().decode(x or []) for x in ids.to_pylist()], pa.string())

    run.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return docs.select(*without(docs, ["decoded"]), F.arrow_udf(run, "string")("ids").alias("decoded"))


def word_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens, ids_sha256, decoded_sha256`` of each text's encoding.

    The first hash is of the ids as little-endian 32-bit numbers, the second
    of the decoded text in UTF-8.  Null counts as empty.  Columns of ``docs``
    that have the name of a result give way.
    """
    codec = _shared(docs, tokenizer_file)
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(texts: pa.Array):
        counts = [0] * len(texts)
        hashes = [(hashlib.sha256(), hashlib.sha256()) for _ in counts]
        for i, pieces in codec().encode(texts):
            if pieces:
                hashes[i][0].update(b"".join([p[1] for p in pieces]))
                hashes[i][1].update((b" " if counts[i] else b"") + b" ".join([p[2] for p in pieces]))
                counts[i] += sum([p[0] for p in pieces])
        ids_hash, decoded_hash = ([h[k].hexdigest() for h in hashes] for k in (0, 1))
        return pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(decoded_hash, pa.string())

    return with_text_results(docs, text_udf(run, fields), fields)
