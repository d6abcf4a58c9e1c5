"""Language identification with interpolated Kneser-Ney models over letters.

One model a language gives the chance of each letter after the three before
it.  All models share one store per n-gram length: the sorted hashes of the
n-grams that any language has, beside a row with one log-probability a
language.  A text has the language whose model gives it the lowest
cross-entropy per letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdigest.llm.hashing import U, mix
from webdigest.llm.texts import portions, quoted, raw_texts, text_udf, with_text_results

ORDER = 4
UNKNOWN = "und"
# Chance of a letter that no model has seen, before discounts: all 16-bit codes are alike.
_FLOOR = 2.0**-16
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """By code point: 0 for what is no letter, else the lower-case letter's code in 16 bits."""
    if not _letters:
        table = np.zeros(0x110000, np.uint16)
        for c in range(0x20000):
            if chr(c).isalpha():
                table[c] = min(ord(chr(c).lower()[0]), 0xFFFF)
        table[0x20000:0x32000] = 0xFFFF
        _letters.append(table)
    return _letters[0]


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter or gap of texts that lie end to end, and each text's offsets in them.

    A gap is a run of anything but letters.  16 bits hold a letter, the last one lowest; before a text stand gaps.
    """
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = _letter_table()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[chars[:-1][chars[:-1] < len(keep)]] = True
    starts = np.concatenate([[0], np.cumsum(keep)])[chars]
    last = codes[keep].astype(U)
    grams = last.copy()
    for back in range(1, ORDER):
        grams[back:] |= last[:-back] << U(16 * back)
    for at in range(ORDER - 1):  # what stands before a text belongs to another one
        first = starts[:-1] + at
        grams[first[first < starts[1:]]] &= U((1 << 16 * (at + 1)) - 1)
    return grams, starts


class HashedRows:
    """Rows of numbers under 64-bit keys, which are stored as sorted hashes."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~U(0))
        self.rows = np.concatenate([rows[order], np.zeros((1, rows.shape[1]))]).astype(np.float32)
        self.shift = U(64 - max(8, len(keys).bit_length() + 1))
        heads = np.arange(1 << (64 - int(self.shift)), dtype=U) << self.shift
        self.first = np.searchsorted(self.hashes, heads).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place, and whether it is there: hashes with the same first bits stand together."""
        hashes = mix(keys)
        at = np.minimum(self.first[hashes >> self.shift], len(self.hashes) - 1)
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return at, self.hashes[at] == hashes


class LanguageModels:
    """Kneser-Ney models of ``languages``, from the counts of each language's n-grams of length ORDER."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray]):
        self.languages = languages
        # How texts of each language usually fare, and how many spreads beyond that they are rejected.
        self.middles, self.spreads = np.zeros(len(languages)), np.ones(len(languages))
        self.limits = np.full(len(languages), np.inf)
        levels = [list(zip(grams, counts))]
        for n in range(ORDER - 1, 0, -1):  # a shorter n-gram counts once for each letter found before it
            levels.append([np.unique(g & U((1 << 16 * n) - 1), return_counts=True) for g, _ in levels[-1]])
        self.stores: list[tuple[HashedRows, HashedRows]] = []
        for level in reversed(levels if languages else []):
            keys = np.unique(np.concatenate([g for g, _ in level]))
            contexts = np.unique(keys >> U(16))
            seen, weights = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
            for i, (g, c) in enumerate(level):
                if not len(g):
                    continue
                once, twice = (c == 1).sum(), (c == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                of = np.searchsorted(contexts, g >> U(16))
                total, kinds = np.bincount(of, c, len(contexts)), np.bincount(of, minlength=len(contexts))
                seen[np.searchsorted(keys, g), i] = (c - discount) / total[of]
                weights[:, i] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            shorter = np.exp(self.log_chances(keys, len(self.stores)))
            chances = seen + weights[np.searchsorted(contexts, keys >> U(16))] * shorter
            self.stores.append((HashedRows(keys, np.log(chances)), HashedRows(contexts, np.log(weights))))

    def log_chances(self, grams: np.ndarray, order: int) -> np.ndarray:
        """For each n-gram, one log-probability a language of its last letter after the ``order - 1`` before it."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), np.log(_FLOOR), np.float32)
        known, contexts = self.stores[order - 1]
        grams = grams & U((1 << 16 * order) - 1)
        at, found = known.find(grams)
        out = known.rows[at]
        if len(new := np.flatnonzero(~found)):
            at, found = contexts.find(grams[new] >> U(16))
            out[new] = np.where(found[:, None], contexts.rows[at], 0) + self.log_chances(grams[new], order - 1)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the cross-entropy per letter under each language, and the number of letters."""
        data, offsets = raw_texts(texts)
        entropy, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for a, b in portions(offsets):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if not len(part):
                continue
            grams, starts = letter_grams(part, ends)
            full = np.flatnonzero(starts[1:] > starts[:-1])
            sums = np.add.reduceat(self.log_chances(grams, ORDER), starts[full], axis=0, dtype=np.float64)
            entropy[a + full] = -sums / (starts[full + 1] - starts[full])[:, None]
            letters[a + full] = np.add.reduceat((grams & U(0xFFFF) != 0).astype(np.int64), starts[full])
        return entropy, letters


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each language's texts hold each n-gram."""

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                data, offsets = raw_texts(batch.column("text").filter(pa.array([x == lang for x in langs])))
                for a, b in portions(offsets):
                    if offsets[b] > offsets[a]:
                        grams, _ = letter_grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                        keys, n = np.unique(grams, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, per_language: int = 1000, slack: float = 1.5) -> LanguageModels:
    """Models of each non-null ``lang`` of ``labelled``, from whole texts of about ``per_language`` documents each.

    The sample is drawn by a hash of ``doc_id``.  A fifth of it calibrates when
    a text is rejected: ``slack`` times beyond the cross-entropy of all but
    one in a thousand of the language's own texts, measured in deviations that
    shrink with length.
    """
    labelled = labelled.where(quoted("lang").isNotNull() & quoted("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], [], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5))
    sample = labelled.where(draw < F.element_at(share, F.col("lang")) * 1_000_000)
    # Bounded by the sample: the n-grams of some thousand texts.
    counts = gram_counts(sample.where(fold > 0)).toPandas()
    parts = [counts[counts.lang == lang].sort_values("gram") for lang in languages]
    models = LanguageModels(
        languages, [p.gram.to_numpy(np.int64).view(U) for p in parts], [p.n.to_numpy(np.int64) for p in parts]
    )
    own = identify(sample.where(fold == 0), models, "lang_pred", "entropy", "letters").toPandas()
    own = own[(own.letters > 0) & (own.lang == own.lang_pred)]
    for i, lang in enumerate(languages):
        rows = own[own.lang == lang]
        if len(rows) >= 20:
            models.middles[i] = np.average(rows.entropy, weights=rows.letters)
            off = (rows.entropy - models.middles[i]) * np.sqrt(rows.letters)
            models.spreads[i] = max(off.std(), 1e-6)
            models.limits[i] = slack * max(np.quantile(off, 0.999) / models.spreads[i], 4.0)
    return models


def identify(docs: DataFrame, models: LanguageModels, *only: str, tolerance: float = 1.25) -> DataFrame:
    """``docs`` with ``lang_pred, score, entropy, letters, accepted`` from its texts alone.

    ``score`` is the chosen language's part of the likelihood of 50 letters (or
    all, if fewer).  ``accepted`` is false where even the best model finds the
    text strange: beyond the language's limit, and over ``tolerance`` times its
    usual cross-entropy.  Null texts and texts without a letter are ``und`` with
    score 0, never accepted.  Equal cross-entropies go to the first language by
    name.  Columns of ``docs`` that have the name of a result give way; with
    ``only``, the other results are left out.
    """
    fields = "lang_pred string, score double, entropy double, letters bigint, accepted boolean"
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(texts: pa.Array):
        m = shared.value
        if not m.languages:
            return [[UNKNOWN] * len(texts), pa.array(np.zeros(len(texts))), pa.array(np.zeros(len(texts))), pa.array(np.zeros(len(texts), np.int64)), pa.array(np.zeros(len(texts), bool))]
        entropy, letters = m.entropies(texts)
        best = entropy.argmin(1)
        low = entropy[np.arange(len(best)), best]
        score = 1 / np.exp(-(entropy - low[:, None]) * np.minimum(letters, 50)[:, None]).sum(1)
        known = letters > 0
        usual = (low - m.middles[best]) * np.sqrt(letters) / m.spreads[best] <= m.limits[best]
        accepted = known & (usual | (low <= tolerance * m.middles[best]))
        return [
            pa.array([m.languages[i] if k else UNKNOWN for i, k in zip(best, known)]),
            pa.array(np.where(known, score, 0.0)), pa.array(low), pa.array(letters), pa.array(accepted),
        ]

    out = with_text_results(docs, text_udf(run, fields), fields)
    return out.drop(*[f.split()[0] for f in fields.split(", ") if only and f.split()[0] not in only])


def held_out(doc_id: Column) -> Column:
    """A quarter of documents, by the CRC-32 of the id as text, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
