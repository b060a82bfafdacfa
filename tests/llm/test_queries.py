"""Validate the query entry points on a realistic corpus against SQL, brute-force references and held-out labels."""

from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import DEFAULT_FILE
from tallyhouse.llm.definitions import COMMON_LINE_REMOVAL
from tests.comparison import assert_same_rows, connect
from tests.llm import (
    test_bpe,
    test_neighbours,
    test_sanitization,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.samples import sorted_rows
from tests.test_lost_executors import simulate_executor_loss


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def rows(sample):
    return (
        duckdb.read_parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .fetchall()
    )


@pytest.fixture(scope="module")
def token_ids(rows):
    tokenizer = tokenizers.Tokenizer.from_buffer(
        test_bpe.read_tokenizer_file(DEFAULT_FILE)
    )
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in rows
    }


def test_common_line_removal(spark, sample):
    expected = connect(sample).sql(COMMON_LINE_REMOVAL).to_arrow_table()
    assert_same_rows(queries.common_line_removal(spark, sample), expected)


def test_personal_data_spans(spark, sample, rows):
    actual = {
        row.doc_id: row for row in queries.personal_data_spans(spark, sample).collect()
    }
    for doc_id, text in rows:
        spans = test_sanitization.reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in test_sanitization.PATTERNS
        ]
        assert actual[doc_id][1:6] == (*counts, digest(serialized_spans))
        assert actual[doc_id].spans.startswith(serialized_spans)


def test_token_round_trip(spark, sample, rows, token_ids):
    expected = [
        (n, len(token_ids[n]), digest(",".join(map(str, token_ids[n]))), digest(text))
        for n, text in rows
    ]
    assert sorted_rows(queries.token_round_trip(spark, sample)) == sorted_rows(expected)


def test_sequence_packing_plan(spark, sample, token_ids):
    plan = queries.sequence_packing_plan(spark, sample).toPandas()
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == {
        n: len(ids) + 1 for n, ids in token_ids.items()
    }
    assert plan.n_tokens.sum() / plan.groupby("sequence_id").capacity.max().sum() > 0.99


def test_simhash_near_duplicates(spark, sample, rows):
    simhashes = {
        doc_id: test_simhash.reference_simhash(text) % 2**64 for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if a < b and (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    components = test_simhash.reference_connected_components(edges)
    expected = [
        (doc_id, f"{value:016x}", components.get(doc_id, doc_id))
        for doc_id, value in simhashes.items()
    ]
    assert sorted_rows(queries.simhash_near_duplicates(spark, sample)) == sorted_rows(
        expected
    )


def test_repeated_passage_removal(spark, sample, rows):
    cleaned = test_suffix_dedup.brute_force(rows, 50)
    expected = [
        (doc_id, size, size - len(text), len(spans), digest(text))
        for doc_id, size, spans, text in cleaned
    ]
    assert sorted_rows(queries.repeated_passage_removal(spark, sample)) == sorted_rows(
        expected
    )


def test_embedding_neighbours(spark, sample):
    vectors = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    expected = np.argsort(
        -test_neighbours.cosine_similarities(np.array(vectors["embedding"].to_pylist()))
    )[:, :5]
    actual = queries.embedding_neighbours(spark, sample).collect()
    assert len(actual) == 5 * len(expected[::50])
    assert np.mean([row.vec_id in expected[row.query_id] for row in actual]) >= 0.9


def test_quality_grades_of_held_out_documents(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    pq.write_table(labels[:250], tmp_path / "labels.parquet")
    held_out = (
        queries.quality_grades(spark, str(tmp_path))
        .toPandas()
        .merge(labels[250:].to_pandas())
    )
    assert held_out.query("quality == 1 and toxic == 0").keep.mean() > 0.97
    assert held_out.query("quality == 0").keep.mean() < 0.1


@pytest.mark.parametrize(
    "query", [queries.repeated_passage_removal, queries.simhash_near_duplicates]
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(spark, sample, query):
    result = query(spark, sample)
    baseline = sorted_rows(result)
    simulate_executor_loss(spark)
    assert sorted_rows(result) == baseline
