import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_byte_buffer
from tallyhouse.llm.bpe import DEFAULT_FILE, BpeTokenizer, Vocabulary
from tallyhouse.llm.transducer import Transducer
from tests.llm.samples import EDGE_CASE_ROWS, documents, words

EDGE_CASE_FRAGMENTS = [
    *"ab1 ' !\n\tsSdé語😀\xa0\x1c\x85\x00²\r",
    "  ",
    "'s",
    "'re",
    "'ll",
    "　",
    "́",
    "<|endoftext|>",
    "<|",
]


def read_tokenizer_file(filename):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], filename), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_FILE))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    unicode_chars = [
        chr(codepoint)
        for codepoint in range(0x20, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return [
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(3000)
        ),
        *(
            "".join(rng.choices(unicode_chars + EDGE_CASE_FRAGMENTS * 500, k=40))
            for _ in range(500)
        ),
        *(
            "<|endof",
            "text|>",
            "it'",
            "s",
            "a" * 100_000,
            " " * 5000 + "x",
            words(rng, 50_000),
        ),
    ]


def test_transducer_returns_ids_only_for_known_words(tmp_path):
    rng = random.Random(1)
    candidates = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(1500)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 3)))
        for word in candidates[::2]
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    ids, sizes = Transducer.mapped(tmp_path / "lexicon").lookup(
        *to_byte_buffer(pa.array(candidates))
    )
    assert [tuple(part) for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
        entries.get(w, ()) for w in candidates
    ]


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": (), b"ed": (3,), b"ing": (4,)}
    entries = [
        (stem + suffix, (first, *rest))
        for stem, first in stems.items()
        for suffix, rest in suffixes.items()
    ]
    assert len(Transducer.compile(entries).final_outputs) == 9


def test_pre_tokenization_matches_reference_tokenizer(library, texts):
    inputs = [text for text in texts if "<|endoftext|>" not in text]
    actual, _ = Vocabulary(read_tokenizer_file(DEFAULT_FILE)).split(pa.array(inputs))
    expected = [
        text[a:b].encode()
        for text in inputs
        for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert actual.to_pylist() == expected


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, library, texts, lexicon_words
):
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS], word="x", count=1)
    tokenizer = BpeTokenizer.for_corpus(docs, lexicon_words=lexicon_words)
    encoded = docs.select("text", tokenizer.encode("text").alias("ids")).withColumn(
        "decoded", tokenizer.decode("ids")
    )
    assert (
        encoded._jdf.queryExecution().executedPlan().toString().count("in_slices(") == 2
    )
    rows = encoded.toArrow().to_pylist()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_handles_empty_corpus_and_arbitrary_token_ids(spark, library):
    tokenizer = BpeTokenizer.for_corpus(documents(spark, []))
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []
    id_lists = [random.Random(seed).choices(range(300), k=8) for seed in range(200)] + [
        [99_999, 64]
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(tokenizer.decode(F.col("ids"))).collect()]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(read_tokenizer_file("word_bpe_49k.json"))
