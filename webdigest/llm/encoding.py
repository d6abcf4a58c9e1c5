"""Byte-level BPE encoding and decoding of whole texts with the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.texts import text_udf, with_text_results, without

# How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern sees it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A match never goes from other characters on into white space, and white space before other characters leaves
# them its last character. So a text may be cut before white space and before the last of it.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")
_BEFORE_SPACE = re.compile(f"(?<=[^{_SPACE}\x1c-\x1f])[{_SPACE}]")

_encoders: dict[str, tuple] = {}


def safe_parts(text: str, size: int = 1 << 18) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that encode as the whole does.

    The library's matcher runs out of stack on very long white space that other
    characters follow, so such a run ends a part before its last character.
    """
    cuts = []
    if len(text) >= 1000:
        cuts = [m.end() - 1 for m in _LONG_SPACE.finditer(text) if m.end() < len(text)]
    at = 0
    for cut in [*cuts, len(text)]:
        while cut - at > size and (m := _BEFORE_SPACE.search(text, at + size, cut)):
            yield text[at : m.start()]
            at = m.start()
        yield text[at:cut]
        at = cut


def load_encoder(rank_file: str) -> tuple:
    """The encoder of a local rank file and its ids as text, loaded once a process."""
    if rank_file not in _encoders:
        import tiktoken

        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        _encoders[rank_file] = encoder, [str(i) for i in range(max(ranks.values()) + 1)]
    return _encoders[rank_file]


def encode(text: str, encoder) -> list[int]:
    """Token ids of a whole text."""
    if len(text) < 1000:
        return encoder.encode_ordinary(text)
    return [i for part in safe_parts(text) for i in encoder.encode_ordinary(part)]


def _shared(docs: DataFrame, rank_file: str):
    """A function that finds the rank file on executors, which get a copy of it."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rsplit("/", 1)[-1]
    return lambda: load_encoder(SparkFiles.get(name))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the tokens of each text; null and empty texts have none."""
    encoder = _shared(docs, rank_file)

    def run(texts: pa.Array):
        enc, _ = encoder()
        # One text's ids at a time are Python numbers, which take many times the room.
        found = [np.array(encode(text.as_py(), enc), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))]

    return with_text_results(docs, text_udf(run, "ids array<int>"), "ids array<int>")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``n_tokens, ids_sha256, decoded_sha256`` of each text's encoding.

    The first hash is of the decimal ids joined by one space, the second of the
    raw bytes that the ids decode to, which are the text's own.  Null counts as
    empty.  Columns of ``docs`` that have the name of a result give way.
    """
    encoder = _shared(docs, rank_file)
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(texts: pa.Array):
        enc, names = encoder()
        counts, ids_hash, decoded_hash = [], [], []
        for text in texts:
            ids = encode(text.as_py(), enc)
            counts.append(len(ids))
            ids_hash.append(hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest())
            decoded_hash.append(hashlib.sha256(enc.decode_bytes(ids)).hexdigest())
        return pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(decoded_hash, pa.string())

    return with_text_results(docs, text_udf(run, fields), fields)


def decode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``decoded`` (binary), the raw bytes that its ``ids`` stand for; null ids stand for none."""
    encoder = _shared(docs, rank_file)

    def run(ids: pa.Array) -> pa.Array:
        enc, _ = encoder()
        return pa.array([enc.decode_bytes(x or []) for x in ids.to_pylist()], pa.binary())

    run.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return docs.select(*without(docs, ["decoded"]), F.arrow_udf(run, "binary")("ids").alias("decoded"))
