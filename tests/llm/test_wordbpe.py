"""BPE with word ends against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest

from webdigest.llm import wordbpe

SCHEMA = "doc_id bigint, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Invented words, random characters, and texts that are hard on splitting and merging."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßİΣñ'!.1", k=rng.randint(1, 12))) for _ in range(4000)]
    anything = [
        "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 0x3000), rng.randrange(0xE000, 0x1FFFF)])) for _ in range(50))
        for _ in range(300)
    ]
    return [
        None, "", " \n", "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "\x1c\x1d a\x85b c", "é ́ Å",
        "Don't WE'LL 's's 12½", "🎉🎉 漢字かな", "x" * 3000 + "ab" * 2000, "!" * 500, " ".join(words), " ".join(words) * 40, *anything,
    ]


def test_same_as_library(spark, texts, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    encoded = wordbpe.encode_words(docs, tokenizer_file)
    decoded = {r.doc_id: r for r in wordbpe.decode_words(encoded, tokenizer_file).collect()}
    digests = {r.doc_id: r for r in wordbpe.word_digests(docs, tokenizer_file).collect()}
    assert len(decoded) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        whole = library.decode(ids, skip_special_tokens=False)
        assert list(decoded[i].ids) == ids
        assert decoded[i].decoded == whole
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_no_documents(spark, tokenizer_file):
    assert wordbpe.word_digests(spark.createDataFrame([], SCHEMA), tokenizer_file).collect() == []


def test_both_ways_to_merge_agree(tokenizer_file):
    codec, rng = wordbpe.WordBPE(tokenizer_file), random.Random(4)
    words = sorted({"".join(rng.choices("theraino", k=rng.randint(1, 32))) for _ in range(500)})
    assert codec.merge_alike(words, 32) == [codec.merge(w) for w in words]
