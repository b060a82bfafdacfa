"""Test models for held-out accuracy and data leakage."""

from datetime import date
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENTS, SUBSCRIPTIONS, TICKETS
from tallyhouse.functions.periods import utc_day
from tallyhouse.models import churn, queries
from tallyhouse.models.segments import cluster_workspaces
from tallyhouse.models.themes import discover_themes
from tallyhouse.models.topics import TopicModel
from tallyhouse.operators.cleaning import silver_rows
from tallyhouse.plans import enrichment, silver
from tallyhouse.revenue.history import with_validity_intervals
from tallyhouse.sources.dataset import Dataset
from tallyhouse.support.keywords import KeywordClassifier
from tests import awkward_data
from tests.comparison import assert_same_rows, expected_result
from tests.rows import make_df, raw, make_ticket, tuples

LABELLED_SCHEMA = "feedback_text string, topic string, sentiment string"


def test_topic_model_accuracy_on_held_out_labels(spark, sample):
    predictions = queries.ticket_topic_model(spark, sample).toPandas()
    tickets = (
        expected_result("silver_support_feedback", sample)
        .to_pandas()
        .merge(predictions, validate="1:1")
    )
    labels = pd.read_parquet(f"{sample}/ticket_labels.parquet")
    joined = tickets.merge(labels, "left", "ticket_id", suffixes=("", "_true"))
    time_split = np.where(joined.created_at < "2026-03-01", "train", "held_out")
    assert len(joined) == len(predictions)
    assert (
        joined.split == np.where(joined.topic_true.isna(), "unlabelled", time_split)
    ).all()
    assert joined.confidence.between(0, 1).all()
    for column in ("topic", "sentiment"):
        held_out = joined[joined.split == "held_out"].dropna(subset=f"{column}_true")
        assert (held_out[column] == held_out[f"{column}_true"]).mean() >= 0.8


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward, tmp_path):
    predictions_df = queries.ticket_topic_model(spark, awkward)
    held_out_ids = {
        row.ticket_id for row in predictions_df.where("split = 'held_out'").collect()
    }
    tables = awkward_data.read(awkward)
    for label in tables["ticket_labels"]:
        if label["ticket_id"] in held_out_ids:
            label.update(topic="leaked", sentiment="leaked")
    assert held_out_ids
    assert_same_rows(
        queries.ticket_topic_model(spark, awkward_data.write(tables, tmp_path)),
        predictions_df,
    )


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [([], (None, None, None)), ([("123", "billing", None)], ("billing", None, 1.0))],
)
def test_enrichment_handles_empty_or_minimal_training_data(
    spark, lake, examples, verdict
):
    tickets_df = silver.build_rows_with_audit_columns(
        lake, TICKETS, raw(spark, TICKETS, make_ticket("T1", "Hello"))
    )
    enrichment.enrich(
        lake, tickets_df, TopicModel.fit(make_df(spark, LABELLED_SCHEMA, *examples))
    )
    assert tuples(lake.enriched_tickets.read(), "topic", "sentiment", "confidence") == [
        verdict
    ]


def test_theme_discovery_ignores_boilerplate(spark):
    texts = [
        f"Dear team, refund {amount} dollars now. Best wishes from us."
        for amount in range(6)
    ]
    texts += [
        f"Dear team, {'so ' * 5_000}. Add dark mode to the {part}."
        for part in ("menu", "grid", "app", "map")
    ]
    texts += ["Dear team, it is slow. Best wishes from us."] * 5 + [
        "Dear team, a one-off remark."
    ]
    tickets_df = silver_rows(
        raw(
            spark,
            TICKETS,
            *(make_ticket(f"T{n}", text) for n, text in enumerate(texts)),
        ),
        TICKETS,
    )
    themes_df = discover_themes(KeywordClassifier().classify(tickets_df))
    assert tuples(themes_df, "theme", "ticket_count") == [
        ("(other)", 1),
        ("add dark mode", 4),
        ("refund # dollars", 6),
    ]


def test_churn_scores_rank_churned_workspaces_higher(spark, sample):
    events = expected_result("silver_app_events", sample).to_pandas()
    cutoff = pd.Timestamp("2026-03-01")
    days = (events.event_ts - cutoff).dt.days
    before = set(events.workspace_id[days.between(-28, -1)])
    after = set(events.workspace_id[days.between(0, 27)])
    scores = queries.workspace_churn_model(spark, sample).toPandas()
    assert sorted(zip(scores.workspace_id, scores.churned)) == sorted(
        (name, name not in after) for name in before
    )
    assert scores.churn_probability.between(0, 1).all()
    churned, retained = (
        scores.churn_probability[scores.churned == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (churned[:, None] > retained).mean() >= 0.75
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.1
    )


def test_churn_features_use_only_data_before_cutoff(spark, awkward):
    data = Dataset(spark, awkward)
    cutoff = date(2026, 3, 4)
    events_df = data.current(EVENTS)
    tickets_df = KeywordClassifier().classify(data.current(TICKETS))
    subscriptions_df = data.versions(SUBSCRIPTIONS)
    full_history_df = churn.build_feature_snapshots(
        events_df, tickets_df, with_validity_intervals(subscriptions_df), [cutoff]
    )
    point_in_time_df = churn.build_feature_snapshots(
        events_df.where(utc_day("event_ts") < cutoff),
        tickets_df.where(utc_day("created_at") < cutoff),
        with_validity_intervals(
            subscriptions_df.where(F.col("_batch_id") < cutoff.isoformat())
        ),
        [cutoff],
    )
    assert (
        tuples(full_history_df.drop("churned"))
        == tuples(point_in_time_df.drop("churned"))
        != []
    )


def test_k_means_segments_converge_with_low_cost(spark, sample):
    events = expected_result("silver_app_events", sample).to_pandas()
    result = (
        queries.workspace_usage_segments(spark, sample)
        .toPandas()
        .set_index("workspace_id")
        .sort_index()
    )
    assert result.event_count.to_dict() == events.workspace_id.value_counts().to_dict()
    assert result.segment.value_counts().index.tolist() == [0, 1, 2, 3]
    profiles = pd.crosstab(
        events.workspace_id, events.event_name, normalize="index"
    ).to_numpy()

    def get_squared_distances(segments):
        centroids = np.array(
            [
                profiles[segments == segment].mean(axis=0)
                for segment in np.unique(segments)
            ]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_converged_cost(seed):
        segments = np.random.default_rng(seed).integers(4, size=len(profiles))
        for _ in range(100):
            segments = get_squared_distances(segments).argmin(axis=1)
        return get_squared_distances(segments).min(axis=1).sum()

    assert result.squared_distance.tolist() == pytest.approx(
        get_squared_distances(result.segment.to_numpy()).min(axis=1).tolist()
    )
    assert result.squared_distance.sum() <= 1.1 * min(
        map(compute_converged_cost, range(10))
    )


@pytest.mark.parametrize(
    ("names", "segments"),
    [(["login"], [0]), (["signup", "login", "publish", "publish"], [1, 2, 0, 0])],
)
def test_segment_count_is_capped_by_distinct_profiles(spark, names, segments):
    events_df = make_df(
        spark, "workspace_id string, event_name string", *zip("abcd", names)
    )
    result = tuples(cluster_workspaces(events_df, restarts=2))
    assert [row[2:] for row in result] == [(segment, 0.0) for segment in segments]


@pytest.mark.parametrize(
    "name",
    [
        "ticket_topic_model",
        "feedback_theme_discovery",
        "workspace_churn_model",
        "workspace_usage_segments",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []


def test_topic_model_uses_rare_terms_in_large_vocabulary(spark):
    filler = " ".join(map("".join, islice(product(ascii_lowercase, repeat=4), 35_000)))
    examples = [("refund", "billing", None), ("sluggish", "performance", None)] * 2
    examples += [(filler, topic, None) for _, topic, _ in examples]
    tickets_df = make_df(
        spark,
        "feedback_text string, priority string",
        *((text, "low") for text, _, _ in examples[:2]),
    )
    predictions_df = TopicModel.fit(
        make_df(spark, LABELLED_SCHEMA, *examples)
    ).classify(tickets_df)
    assert tuples(predictions_df, "topic") == [("billing",), ("performance",)]
