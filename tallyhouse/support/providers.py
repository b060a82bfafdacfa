"""Classify tickets across the cluster with any function that takes and returns JSON text."""

import json
import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import distribute_library
from tallyhouse.support.classifier import CONTEXT_COLUMNS, TEXT_COLUMN, Classifier
from tallyhouse.support.keywords import (
    DEFAULT_RULE,
    RULES,
    SUMMARY_LENGTH,
    KeywordClassifier,
)
from tallyhouse.support.replies import decode_replies

Provider = Callable[[str], str | None]

API_KEY_ENV_VAR = "TALLYHOUSE_API_KEY"
CLASSIFIER_NAMES = ("rules", "in_process", "external")


def with_requests(tickets: DataFrame) -> DataFrame:
    """Add a ``request`` column with the provider's JSON payload: the ticket's ``text`` and ``context``."""
    payload = F.struct(
        F.col(TEXT_COLUMN).alias("text"), F.struct(*CONTEXT_COLUMNS).alias("context")
    )
    return tickets.withColumn("request", F.to_json(payload))


@dataclass(frozen=True)
class ProviderClassifier:
    """Calls ``provider`` from every task, with up to ``concurrency`` concurrent calls per task.

    Only requests and replies pass through Python, in Arrow batches; requests are deduplicated within each
    batch. An invalid reply yields a null prediction. If the provider raises, the job fails.
    """

    name: str
    provider: Provider
    concurrency: int = 1

    def classify(self, tickets: DataFrame) -> DataFrame:
        distribute_library(tickets.sparkSession)
        provider = self.provider
        concurrency = self.concurrency

        @F.arrow_udf("string")
        def call_provider(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                for batch in batches:
                    requests = batch.dictionary_encode()
                    replies = list(map_fn(provider, requests.dictionary.to_pylist()))
                    yield pa.array(replies, pa.string()).take(requests.indices)

        # Mark the UDF non-deterministic so the optimizer can't duplicate the call in every expression that uses it.
        reply_columns = {
            "body": call_provider.asNondeterministic()("request"),
            "http_status": F.lit(200),
        }
        return decode_replies(with_requests(tickets).withColumns(reply_columns)).drop(
            "request", "outcome"
        )


@dataclass(frozen=True)
class HttpProvider:
    """Posts each request to ``<address>/classify``, retrying on timeouts, connection errors, 429 and 5xx.

    Returns None if the service rejects the payload (400, 413 or 422), so one bad ticket doesn't fail the job.
    """

    address: str
    api_key: str = field(default="", repr=False)
    timeout_seconds: float = 30
    pauses_seconds: tuple[float, ...] = (1, 4, 16)
    send: Callable = urlopen

    def __post_init__(self) -> None:
        if not self.address:
            raise ValueError("An external provider needs an address.")

    def __call__(self, request: str) -> str | None:
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        http_request = Request(
            f"{self.address.rstrip('/')}/classify", request.encode(), headers
        )
        retry_delays = list(self.pauses_seconds)
        while True:
            try:
                with self.send(http_request, timeout=self.timeout_seconds) as response:
                    return response.read().decode(errors="replace")
            except OSError as error:
                status = error.code if isinstance(error, HTTPError) else None
                if status in (400, 413, 422):
                    return None
                if not retry_delays or not (
                    status is None or status == 429 or status >= 500
                ):
                    raise
            time.sleep(retry_delays.pop(0))


def keyword_provider(request: str) -> str:
    """Apply the keyword rules through the provider interface, to exercise that code path without a network."""
    ticket = json.loads(request)
    text = ticket["text"]
    text_lower = ticket["text"].lower()

    def contains_any(keywords: tuple[str, ...]) -> bool:
        return any(keyword in text_lower for keyword in keywords)

    rule = next((rule for rule in RULES if contains_any(rule.keywords)), DEFAULT_RULE)
    should_cap_severity = (rule.severity, ticket["context"].get("priority")) == (
        "high",
        "low",
    )
    return json.dumps(
        {
            "topic": rule.topic,
            "sentiment": "positive" if contains_any(rule.praise) else rule.sentiment,
            "severity_hint": "medium" if should_cap_severity else rule.severity,
            "confidence": rule.confidence,
            "summary": (
                text
                if len(text) <= SUMMARY_LENGTH
                else text[: SUMMARY_LENGTH - 3] + "..."
            ),
        }
    )


def create_classifier(
    name: str, base_url: str = "", api_key_env_var: str = API_KEY_ENV_VAR
) -> Classifier:
    """Create one of the ``CLASSIFIER_NAMES`` classifiers. 'external' reads its API key from ``api_key_env_var``."""
    match name:
        case "rules":
            return KeywordClassifier()
        case "in_process":
            return ProviderClassifier(name, keyword_provider)
        case "external":
            return ProviderClassifier(
                name,
                HttpProvider(base_url, os.getenv(api_key_env_var, "")),
                concurrency=8,
            )
    raise ValueError(
        f"Unknown classifier {name!r}; choose one of {', '.join(CLASSIFIER_NAMES)}."
    )
