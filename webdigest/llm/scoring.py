"""Log-probabilities of whole documents under word counts and under a recurrent model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdigest.llm.grouping import map_groups
from webdigest.llm.hashing import U, Spans, words
from webdigest.llm.recurrent import RecurrentModel
from webdigest.llm.texts import portions, quoted, raw_texts, text_udf, with_text_results
from webdigest.session import checkpoint_root

# Words whose counts are sent to every executor, and those that the recurrent model tells apart. All other words
# meet their counts in a join.
SENT, MODELLED = 1 << 17, 2048
# How often the tasks that train the model average it, about how many words each learns from in between, words in a row
# of numbered texts, and pieces in which parameters are averaged.
TURNS, SHARE, ROW, PIECES = 8, 1 << 19, 1 << 15, 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and each text's offsets in them."""
    data, offsets = raw_texts(texts)
    found, sizes = [np.zeros(0, U)], [np.zeros(1, np.int64)]
    for a, b in portions(offsets):
        part = _LOWER[data[offsets[a] : offsets[b]]]
        starts, ends, first = words(part, offsets[a : b + 1] - offsets[a])
        found.append(Spans(part).of(starts, ends))
        sizes.append(np.diff(first))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word (as a hash) stands in the texts."""

    def count(batches):
        for batch in batches:
            keys, n = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

    found = docs.where(quoted("text").isNotNull()).select("text").mapInArrow(count, "word bigint, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, at most ``most`` of them, by falling count.

    A histogram of counts gives the count from which on they are few enough, so
    that tasks send no more words than are wanted.
    """
    step = F.floor(F.log2("n") * 8)
    least, taken = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row.step
    found = counts.where(step >= least) if least is not None else counts.limit(0)
    return found.toPandas().sort_values(["n", "word"], ascending=[False, True])


class Lexicon:
    """The most frequent words by hash, with their counts; the first of them are the model's."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = np.append(hashes[order], ~U(0)), np.append(counts[order], 0)
        self.numbers = np.append(np.minimum(order, MODELLED), MODELLED)

    def find(self, hashes: np.ndarray, modelled: int) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number in the model (``modelled`` for all others), and its count (-1: not here)."""
        at = np.searchsorted(self.hashes[:-1], hashes)
        found = self.hashes[at] == hashes
        return np.where(found, np.minimum(self.numbers[at], modelled), modelled), np.where(found, self.counts[at], -1)


def _numbered(texts: DataFrame, lexicon: Lexicon, modelled: int, tasks: int) -> DataFrame:
    """``words, turn``: the model's numbers of all words and ends, many texts a row, dealt to ``tasks`` partitions."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in batches:
            hashes, offsets = word_hashes(batch.column("text"))
            numbers, _ = shared.value.find(hashes, modelled)
            ended = np.insert(numbers, offsets[1:], modelled + 1).astype(np.uint16)
            offsets = offsets + np.arange(len(offsets))
            rows = [ended[offsets[a] : offsets[b]].tobytes() for a, b in portions(offsets, ROW)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["words"])

    dealt = texts.mapInArrow(run, "words binary").repartition(tasks).sortWithinPartitions("words")
    return dealt.withColumn("turn", F.pmod(F.monotonically_increasing_id(), F.lit(TURNS))).checkpoint()


def _mean(group: pa.Table) -> pa.Table:
    """One piece of the parameters: the mean over tasks, weighted by the words that each learned from."""
    n = group.column("n").to_numpy()
    values = np.frombuffer(b"".join(group.column("piece").to_pylist()), np.float32).reshape(len(n), -1)
    mean = (n / n.sum()) @ values.astype(np.float64)
    return pa.table({"at": group.column("at")[:1], "task": group.column("task")[:1], "n": [n.sum()], "piece": [mean.astype(np.float32).tobytes()]})


def train_model(texts: DataFrame, lexicon: Lexicon, model: RecurrentModel, tokens: int) -> int:
    """Trains the model on all texts, which have about ``tokens`` words and ends; gives the number it learned from.

    The texts are dealt into turns.  In each, every task goes on from the same
    model with its own part, and the tasks' parameters are averaged.  A corpus
    too small for that is read whole in each turn.
    """
    rows = _numbered(texts, lexicon, model.words, -(-tokens // (TURNS * SHARE)) or 1)
    whole = tokens < 2 * TURNS * ROW
    fields, learned = "at int, task int, n bigint, piece binary", 0
    for turn in range(TURNS):

        def run(batches):
            own = [np.frombuffer(row, np.uint16) for batch in batches for row in batch.column("words").to_pylist()]
            if own:
                own = np.concatenate(own)
                model.train(own, turn / TURNS, (turn + 1) / TURNS)
                pieces = [piece.tobytes() for piece in np.array_split(model.flat(), PIECES)]
                task = TaskContext.get().partitionId()
                columns = [pa.array(range(PIECES), pa.int32()), pa.array([task] * PIECES, pa.int32()), pa.array([len(own)] * PIECES), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["at", "task", "n", "piece"])

        made = (rows if whole else rows.where(F.col("turn") == turn)).select("words").mapInArrow(run, fields)
        means = sorted(map_groups(made, ["at"], _mean, fields, ["task"]).collect())
        if means:
            model.take(np.frombuffer(b"".join(row.piece for row in means), np.float32))
            learned = means[0].n if whole else learned + means[0].n
    return learned


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are a text's words with A-Z in lower case, then one end.
    ``base_score`` is the log10 probability under smoothed counts of the tokens
    of all documents that aren't held out; ``n_known`` tokens occur there.
    ``score`` is that under a recurrent model, which learns the order of words
    from all these documents and has the chances of words outside its
    vocabulary from the counts.  A null text counts as empty: its end alone is
    scored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    held = F.coalesce(held_out, F.lit(False))
    rows = docs.select("doc_id", held.alias("held_out"), quoted("text").alias("text"))
    learned = rows.where(~F.col("held_out"))
    ends = learned.count()
    counts = word_counts(learned).checkpoint()
    total = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    n, v = total.n + ends, total.v + (ends > 0)
    top = frequent(counts, SENT)
    top_counts = top.n.to_numpy(np.int64)
    lexicon = Lexicon(top.word.to_numpy(np.int64).view(U), top_counts)
    modelled = min(MODELLED, len(top))
    # Smoothed mass of the words that the model doesn't tell apart, an unknown one among them.
    rest = float(total.n - top_counts[:modelled].sum() + 0.1 * (total.v - modelled + 1))
    model = RecurrentModel(top_counts[:modelled], rest, ends)
    train_model(learned.where(quoted("text").isNotNull()).select("text"), lexicon, model, n)
    shared = spark.sparkContext.broadcast((lexicon, model))
    fields = "n_tokens bigint, n_found bigint, base double, model double, n_other bigint, rare array<bigint>, times array<bigint>"

    def run(texts: pa.Array):
        words_, model = shared.value
        hashes, offsets = word_hashes(texts)
        numbers, found = words_.find(hashes, modelled)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        size = len(texts)
        known, other = found >= 0, numbers == modelled
        logs = np.log10(np.maximum(found, 0) + 0.1)
        base = np.bincount(owner[known], logs[known], size)
        # Words that the model doesn't know have their part of the mass of all these.
        own = np.bincount(owner[known & other], logs[known & other], size)
        ended = np.insert(numbers, offsets[1:], modelled + 1)
        score = model.score(ended, offsets + np.arange(size + 1)) / np.log(10) + own
        # The words to look up, once a text.
        pairs = np.stack([owner[~known].astype(U), hashes[~known]], 1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs = pairs[order]
        new = np.ones(len(pairs), bool)
        new[1:] = (pairs[1:] != pairs[:-1]).any(1)
        first = np.flatnonzero(new)
        cuts = pa.array(np.searchsorted(pairs[first, 0], np.arange(size + 1)).astype(np.int32))
        return [
            pa.array(np.diff(offsets) + 1), pa.array(np.bincount(owner[known], minlength=size)), pa.array(base), pa.array(score),
            pa.array(np.bincount(owner[other], minlength=size)),
            pa.ListArray.from_arrays(cuts, pa.array(np.ascontiguousarray(pairs[first, 1]).view(np.int64))),
            pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.append(first, len(pairs))))),
        ]

    scored = with_text_results(rows, text_udf(run, fields), fields).drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("more"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_found"),
    )
    zero = F.lit(0)
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_found") + F.coalesce("more_found", zero) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + more + float(np.log10(ends + 0.1)) - F.col("n_tokens") * float(np.log10(n + 0.1 * (v + 1)))).alias("base_score"),
        (F.col("model") + more - F.col("n_other") * float(np.log10(rest))).alias("score"),
    )
