"""A ticket classifier trained on staff labels, usable as a drop-in replacement for the keyword rules."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import map_lookup
from tallyhouse.functions.text import truncate_text
from tallyhouse.session import run_concurrently, materialize, new_scratch_path
from tallyhouse.support.classifier import TEXT_COLUMN, PREDICTION_COLUMNS
from tallyhouse.support.keywords import (
    DEFAULT_RULE,
    RULES,
    SUMMARY_LENGTH,
    cap_severity,
)

# Feature hashing keeps the model size fixed without dropping any terms.
NUM_FEATURES = 2**15


@dataclass(frozen=True)
class _LabelClassifier:
    """Logistic regression for one label column. No model is trained if there are fewer than two classes."""

    column: str
    labels: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> Self:
        labelled = train_df.filter(F.isnotnull(label_col))
        labels = sorted(
            row[0] for row in labelled.select(label_col).distinct().collect()
        )
        if len(labels) < 2:
            return cls(label_col, labels, None)
        indexed = labelled.withColumn(
            "label", F.array_position(F.lit(labels), F.col(label_col)) - 1
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            rawPredictionCol="",
            predictionCol="_choice",
            regParam=0.05,
            tol=1e-3,
        )
        model = estimator.fit(indexed)
        if len(labels) == 2:
            # A binary model's training summary references the session, which can't be serialized for tasks.
            # Save and reload the model to drop the summary.
            path = new_scratch_path(train_df.sparkSession, "model")
            model.save(path)
            model = LogisticRegressionModel.load(path)
        return cls(label_col, labels, model)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted label, and its probability as ``confidence``."""
        if self.model is None:
            scored = df.withColumn(
                "probability", F.array_repeat(F.lit(1.0), len(self.labels))
            )
        else:
            scored = self.model.transform(df).withColumn(
                "probability", vector_to_array(F.col("probability"))
            )
        max_prob = F.array_max("probability")
        label = F.get(
            F.lit(self.labels).cast("array<string>"),
            F.array_position("probability", max_prob).cast("int") - 1,
        )
        return scored.withColumns({self.column: label, "confidence": max_prob}).drop(
            "probability", "_choice"
        )


@dataclass(frozen=True)
class TopicModel:
    """Predicts topic and sentiment from unigrams and bigrams of the full text. Confidence refers to the topic."""

    vocabulary: HashingTF
    topic: _LabelClassifier
    sentiment: _LabelClassifier

    @classmethod
    def fit(cls, labelled_tickets: DataFrame) -> Self:
        """Train on tickets labelled with ``topic`` and ``sentiment``. Each classifier skips its null labels.

        Term frequencies are binary, so repetitive text such as a pasted log can't dominate the features.
        """
        tokenized = _with_terms(labelled_tickets)
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="_features",
            numFeatures=NUM_FEATURES,
            binary=True,
        )
        train_df = materialize(
            hashing_tf.transform(tokenized).select("_features", "topic", "sentiment")
        )
        fit_jobs = [
            partial(_LabelClassifier.fit, train_df, label_col)
            for label_col in ("topic", "sentiment")
        ]
        return cls(
            hashing_tf, *run_concurrently(labelled_tickets.sparkSession, fit_jobs)
        )

    @property
    def name(self) -> str:
        """A name unique to each fit, so that a retrained model reclassifies stored tickets."""
        return f"topic_model-{self.vocabulary.uid[-12:]}"

    def classify(self, tickets: DataFrame) -> DataFrame:
        """Add prediction columns to ``tickets``. Severity comes from the predicted topic's keyword rule."""
        predictions = self.topic.predict(
            self.sentiment.predict(self.vocabulary.transform(_with_terms(tickets)))
        )
        severity = cap_severity(
            map_lookup(
                "topic", {rule.topic: rule.severity for rule in (*RULES, DEFAULT_RULE)}
            )
        )
        enriched = predictions.withColumns(
            {
                "severity_hint": severity,
                "summary": truncate_text(TEXT_COLUMN, SUMMARY_LENGTH),
            }
        )
        return enriched.select(*tickets.columns, *PREDICTION_COLUMNS)


def _with_terms(tickets: DataFrame) -> DataFrame:
    """Add unigrams and bigrams as ``_terms``. A '^' start token ensures every text has at least one term."""
    words = F.array_prepend(
        F.regexp_extract_all(F.lower(TEXT_COLUMN), F.lit(r"(\p{L}+|\p{So})")), "^"
    )
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        tickets.withColumn("_words", words)
    )
    return with_bigrams.withColumn("_terms", F.concat("_words", "_pairs"))
