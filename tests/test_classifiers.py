"""Tests for classifying tickets and storing predictions. Text, URLs and API keys are fake; no requests are sent."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tallyhouse.feeds import TICKETS
from tallyhouse.plans import enrichment, queries, silver
from tallyhouse.support.classifier import (
    CONTEXT_COLUMNS,
    PREDICTION_COLUMNS,
    FallbackClassifier,
)
from tallyhouse.support.keywords import KeywordClassifier, KeywordRule
from tallyhouse.support.providers import (
    HttpProvider,
    ProviderClassifier,
    create_classifier,
)
from tests.comparison import assert_same_rows, expected_result
from tests.rows import make_df, raw, make_ticket, tuples


@pytest.fixture
def tickets(spark, lake):
    return lambda *records: silver.build_rows_with_audit_columns(
        lake, TICKETS, raw(spark, TICKETS, *records)
    )


def make_stub_classifier(topic: str | None) -> ProviderClassifier:
    return ProviderClassifier("model", lambda request: json.dumps({"topic": topic}))


@pytest.mark.parametrize("name", ["rules", "in_process"])
def test_keyword_rules(tickets, name):
    cases = {
        ("Red FLAG and an error", "high"): ("performance", "negative", "high", 0.92),
        ("Comments disappear", "low"): ("reliability", "negative", "medium", 0.94),
        ("x" * 40_000 + " explanation", "medium"): ("billing", "negative", "high", 0.9),
        ("Invites are fast", "low"): ("collaboration", "positive", "medium", 0.84),
        ("Invites are odd", "low"): ("collaboration", "negative", "medium", 0.84),
        ("The first-run tour", "high"): ("onboarding", "positive", "low", 0.88),
        ("No success\n state", "high"): ("ux_clarity", "negative", "medium", 0.82),
        ("Upgrading was fast", "high"): (
            "general_product_feedback",
            "neutral",
            "medium",
            0.73,
        ),
    }
    tickets_df = tickets(
        *(
            make_ticket(str(n), text, priority=priority)
            for n, (text, priority) in enumerate(cases)
        )
    )
    predictions = tuples(
        create_classifier(name).classify(tickets_df),
        "ticket_id",
        *PREDICTION_COLUMNS[:4],
    )
    assert [prediction[1:] for prediction in predictions] == list(cases.values())


def test_keyword_rules_are_configurable_and_require_only_text_column(spark):
    refund_classifier = KeywordClassifier(
        (KeywordRule("refunds", ("refund",), "negative", "high", 0.5),)
    )
    classified_df = refund_classifier.classify(
        make_df(spark, "feedback_text string", ("Refund, please",))
    )
    assert tuples(classified_df, "topic", "severity_hint") == [("refunds", "high")]
    assert refund_classifier.name != KeywordClassifier().name


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_requests_and_responses_round_trip_through_json(request, spark, tables):
    folder = request.getfixturevalue(tables)
    result = queries.classify_with_provider(spark, folder)
    assert_same_rows(result.drop("request"), expected_result("enrich_feedback", folder))
    assert {row.ticket_id: json.loads(row.request) for row in result.collect()} == {
        row["ticket_id"]: {
            "text": row["feedback_text"],
            "context": {name: row[name] for name in CONTEXT_COLUMNS},
        }
        for row in expected_result("silver_support_feedback", folder).to_pylist()
    }


def test_enrichment_uses_logged_responses_with_keyword_fallback(spark, awkward):
    keyword_topics = {
        row["ticket_id"]: row["topic"]
        for row in expected_result("enrich_feedback", awkward).to_pylist()
    }
    expected = [
        (
            (row["ticket_id"], "external", row["topic"])
            if row["topic"] != "unknown"
            else (
                row["ticket_id"],
                KeywordClassifier().name,
                keyword_topics[row["ticket_id"]],
            )
        )
        for row in expected_result("provider_verdicts", awkward).to_pylist()
    ]
    enriched_df = queries.logged_reply_enrichment(spark, awkward)
    assert tuples(enriched_df, "ticket_id", "classifier", "topic") == sorted(expected)


def test_incremental_enrichment_classifies_only_new_and_changed_tickets(lake, tickets):
    enrichment.enrich(
        lake,
        tickets(*(make_ticket(ticket_id, "a b") for ticket_id in "12345")),
        make_stub_classifier("first"),
    )
    updated_df = tickets(
        make_ticket("1", "a b"),
        make_ticket("2", " a\n b", user_comment="Any news?"),
        make_ticket("3", "a B"),
        make_ticket("4", "a b", priority="low"),
        make_ticket("6", "a b"),
    )
    actions_df = enrichment.enrich(
        lake, updated_df, make_stub_classifier("second")
    ).select("ticket_id", "action")
    assert tuples(actions_df) == list(
        zip("23456", ["reused", "reclassified", "reclassified", "withdrawn", "new"])
    )
    assert tuples(
        lake.enriched_tickets.read(), "ticket_id", "topic", "user_comment"
    ) == [
        ("1", "first", ""),
        ("2", "first", "Any news?"),
        *((ticket_id, "second", "") for ticket_id in "346"),
    ]


def test_fallback_predictions_are_replaced_when_primary_recovers(lake, tickets):
    tickets_df = tickets(make_ticket("1", "slow"))
    classifier = FallbackClassifier(make_stub_classifier(None), KeywordClassifier())
    enrichment.enrich(lake, tickets_df, classifier)
    with pytest.raises(PythonException):
        enrichment.enrich(
            lake, tickets_df, ProviderClassifier("broken", lambda request: 1 / 0)
        )
    assert tuples(lake.enriched_tickets.read(), "topic") == [("performance",)]
    enrichment.enrich(
        lake, tickets_df, replace(classifier, primary=make_stub_classifier("speed"))
    )
    assert tuples(lake.enriched_tickets.read(), "topic", "_classifier") == [
        ("speed", "model")
    ]


def test_create_classifier_rejects_unknown_name_and_missing_url():
    with pytest.raises(ValueError, match="Unknown classifier"):
        create_classifier("tea leaves")
    with pytest.raises(ValueError, match="address"):
        create_classifier("external")


def make_mock_provider(*outcomes: int | Exception) -> tuple[HttpProvider, list]:
    """Return a provider that simulates the given HTTP statuses or exceptions in order, and its request log."""
    sent_requests = []

    def mock_send(request, timeout):
        outcome = outcomes[len(sent_requests)]
        sent_requests.append(request)
        if outcome == 200:
            return io.BytesIO(b"{}")
        raise (
            outcome
            if isinstance(outcome, Exception)
            else HTTPError(request.full_url, outcome, "", None, None)
        )

    return (
        HttpProvider(
            "https://classifier.example/v1/",
            "made-up-key",
            pauses_seconds=(0, 0),
            send=mock_send,
        ),
        sent_requests,
    )


def test_http_provider_retries_transient_errors():
    provider, sent_requests = make_mock_provider(TimeoutError(), 429, 200)
    assert provider('{"text": "é"}') == "{}"
    last_request = sent_requests[2]
    assert (last_request.get_method(), last_request.full_url) == (
        "POST",
        "https://classifier.example/v1/classify",
    )
    assert (last_request.data.decode(), last_request.get_header("Authorization")) == (
        '{"text": "é"}',
        "Bearer made-up-key",
    )
    assert "made-up-key" not in repr(provider)


@pytest.mark.parametrize("statuses", [(401,), (503, 503, 503)])
def test_http_provider_raises_on_persistent_errors(statuses):
    provider, sent_requests = make_mock_provider(*statuses)
    with pytest.raises(HTTPError):
        provider("{}")
    assert len(sent_requests) == len(statuses)


def test_http_provider_returns_none_for_rejected_request():
    provider, _ = make_mock_provider(413)
    assert provider("{}") is None


def test_concurrent_http_responses_map_to_correct_tickets(tickets):
    def echo(request, timeout):
        return io.BytesIO(
            json.dumps({"summary": json.loads(request.data)["text"]}).encode()
        )

    classifier = create_classifier("external", "https://classifier.example")
    mock_classifier = replace(
        classifier, provider=replace(classifier.provider, send=echo)
    )
    classified_df = mock_classifier.classify(
        tickets(*(make_ticket(str(n), f"text {n % 20}") for n in range(50)))
    )
    assert tuples(classified_df, "summary = feedback_text") == [(True,)] * 50
