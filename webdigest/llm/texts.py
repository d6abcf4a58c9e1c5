"""Text columns in Arrow batches: shared plumbing of the operators that run Python on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def quoted(name: str) -> Column:
    """The column of that very name, also if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """The columns of ``df`` that don't clash with ``names`` (Spark ignores case)."""
    taken = {n.lower() for n in names}
    return [quoted(c) for c in df.columns if c.lower() not in taken]


def with_text_results(docs: DataFrame, udf: Callable[[Column], Column], fields: str, text: str = "text") -> DataFrame:
    """``docs`` and the fields of the struct that ``udf`` makes of each text (null counts as empty).

    ``fields`` is the DDL of that struct.  Columns of ``docs`` that have the
    name of a result give way to it.  The call is marked non-deterministic so
    that Catalyst runs it once and not once for each field.
    """
    names = [f.split()[0] for f in fields.split(",")]
    called = docs.select(*without(docs, names), udf(F.coalesce(quoted(text), F.lit(""))).alias("_of_text"))
    return called.select(*without(called, ["_of_text"]), *[F.col(f"_of_text.{n}").alias(n) for n in names])


def text_udf(per_batch: Callable[[pa.Array], Sequence], fields: str) -> Callable[[Column], Column]:
    """An Arrow UDF giving a struct of ``fields`` for each text; ``per_batch`` returns one sequence a field."""
    names = [f.split()[0] for f in fields.split(",")]

    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in per_batch(texts)], names)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, f"struct<{','.join(f.strip().replace(' ', ':', 1) for f in fields.split(','))}>").asNondeterministic()


def raw_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets that part them (one more than texts)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def portions(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each; a longer text has a range of its own.

    Bounds the memory of array code, which needs many bytes for each byte of text.
    """
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last
