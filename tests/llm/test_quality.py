import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.corpus import CLEAN, JUNK, TOXIC, with_quality_grade
from tallyhouse.llm.quality import QualityModel, ordinal_loss
from tallyhouse.llm.text_features import extract_hashed_features
from tests.llm.samples import EDGE_CASE_ROWS, documents, words

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_text(grade, rng):
    """Generate synthetic text: uppercase with exclamation marks for JUNK, with made-up insults for TOXIC."""
    tokens = words(rng, rng.randint(30, 200)).split()
    if grade == TOXIC:
        tokens[::20] = rng.choices(["grubnik", "snarf", "blort"], k=len(tokens[::20]))
    return "!! ".join(tokens).upper() if grade == JUNK else " ".join(tokens)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    return documents(
        spark,
        [(doc_id, generate_text(min(doc_id % 6, CLEAN), rng)) for doc_id in range(600)],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    ratings = [(doc_id, min(doc_id % 6, CLEAN)) for doc_id in range(300)] + [
        (0, CLEAN),
        (2, None),
        (None, 0),
        (999, 7),
    ]
    return QualityModel.fit(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), max_rated=250
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.standard_normal(23)
    levels = rng.integers(0, 4, 20)
    loss, *gradients = ordinal_loss(*np.split(point, [20]), levels)
    finite_diffs = [
        (ordinal_loss(*np.split(point + step, [20]), levels)[0] - loss) / 1e-6
        for step in 1e-6 * np.eye(23)
    ]
    assert np.concatenate(gradients) == pytest.approx(finite_diffs, abs=1e-4)


def test_features_are_independent_of_other_texts_in_batch():
    single = extract_hashed_features(pa.array(["to To ok"]))
    batched = extract_hashed_features(pa.array(["to", None, "to To ok", "ok"]))
    assert batched.slots[batched.rows == 2].tolist() == single.slots.tolist()
    assert batched.values[batched.rows == 2].tolist() == single.values.tolist()


def test_predicts_grades_of_held_out_documents(model, docs):
    assert model.grades.tolist() == [JUNK, TOXIC, CLEAN]
    assert model.thresholds[0] < model.thresholds[1]
    rows = model.grade(docs.filter("doc_id >= 300"), CLEAN).collect()
    assert (
        np.mean(
            [round(row.expected_grade) == min(row.doc_id % 6, CLEAN) for row in rows]
        )
        > 0.98
    )
    assert all(row.keep == (row.tail_probability >= 0.5) for row in rows)


def test_generalises_to_unseen_word_forms_by_stem(spark):
    rng = random.Random(2)

    def make_text(doc_id):
        tokens = words(rng, 100).split()
        if doc_id % 4 == 0:
            # A made-up insult with a suffix unique to this document.
            tokens[::25] = [f"grubn{doc_id}"] * len(tokens[::25])
        else:
            tokens[::25] = [f"{rng.randrange(10_000, 100_000)}{doc_id}"] * len(
                tokens[::25]
            )
        return " ".join(tokens)

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(100, 400)])
    ratings = [(doc_id, CLEAN if doc_id % 4 else TOXIC) for doc_id in range(100, 300)]
    selected = QualityModel.fit(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    ).select(docs.filter("doc_id >= 300"), CLEAN)
    assert {row.doc_id for row in selected.collect()} == {
        doc_id for doc_id in range(300, 400) if doc_id % 4
    }


def test_handles_edge_cases_and_column_collisions(spark, model):
    long_text = words(random.Random(1), 300_000)
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:3], (None, long_text), (1, long_text), (1, long_text)],
        keep="own",
        doc=1,
    )
    assert (
        model.grade(docs, CLEAN).filter("expected_grade BETWEEN 0 AND 2").count() == 6
    )
    selected = model.select(docs, CLEAN)
    assert selected.columns == docs.columns
    assert sorted((row.doc_id or 0, row.keep) for row in selected.collect()) == [
        (0, "own"),
        (1, "own"),
        (1, "own"),
    ]
    assert model.select(documents(spark, []), CLEAN).collect() == []


@pytest.mark.parametrize(
    "ratings, verdict", [([], (None, 1.0, True)), ([(1, TOXIC)], (1.0, 0.0, False))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(
    spark, docs, ratings, verdict
):
    model = QualityModel.fit(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert {row[2:] for row in model.grade(docs, CLEAN).collect()} == {verdict}


def test_maps_labels_to_grades(spark):
    label_rows = [(0, 0, 1), (1, 1, 1), (2, 1, 0), (3, None, 0), (4, None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    assert [row.grade for row in with_quality_grade(labels).collect()] == [
        JUNK,
        TOXIC,
        CLEAN,
        None,
        TOXIC,
    ]
