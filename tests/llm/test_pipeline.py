"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tallyhouse.llm.bpe import DEFAULT_FILE
from tallyhouse.llm.corpus import CLEAN, JUNK, TOXIC
from tests.llm.samples import EDGE_CASE_ROWS, documents, words
from tests.llm.test_bpe import read_tokenizer_file
from tests.llm.test_quality import generate_text

GRADES = [min(doc_id % 5, CLEAN) for doc_id in range(200)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [generate_text(grade, rng) for grade in GRADES] + [
        words(rng, 20_000),
        words(rng, 100),
    ]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    raw_texts = [
        f"Accept our cookies\n{text}" if doc_id % 3 else text
        for doc_id, text in enumerate(texts)
    ]
    raw_texts[201] += " kim@example.org"
    raw_texts += [texts[2], f"{texts[200]} more"]
    labels = {
        "quality": [int(grade != JUNK) for grade in GRADES],
        "toxic": [int(grade == TOXIC) for grade in GRADES],
    }
    pq.write_table(
        pa.table({"doc_id": range(len(raw_texts)), "text": raw_texts}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(len(GRADES)), **labels}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_packed_sequences_contain_exactly_the_clean_texts(spark, corpus, texts):
    tokens_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += chunk.token_ids
    tokenizer = tokenizers.Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_FILE))
    expected = {
        doc_id: texts[doc_id]
        for doc_id, grade in enumerate([*GRADES, CLEAN])
        if grade == CLEAN
    }
    expected[201] = f"{texts[201]} [EMAIL]"
    decoded = {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == {
        doc_id: text + corpus_pipeline.END_OF_TEXT for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus, texts, name, stage
):
    colliding_columns = dict.fromkeys(
        ["keep", "n_lines", "spans", "original", "doc", "row", "token_ids"], "own"
    )
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1000, f"{texts[200]} kim@example.org")],
        **colliding_columns,
    )
    docs = docs.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    result = stage(spark, docs, corpus)
    rows = result.collect()
    assert 1000 in {row.doc_id for row in rows}
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in colliding_columns} == {"own"}
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert stage(spark, docs.limit(0), corpus).collect() == []
