"""The ticket classifier interface and its input and output columns."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_COLUMN = "feedback_text"
CONTEXT_COLUMNS = ("priority", "product_area", "resolution_status")
PREDICTION_COLUMNS = ("topic", "sentiment", "severity_hint", "confidence", "summary")


class Classifier(Protocol):
    """A ticket classifier backed by keyword rules, an external provider or a trained model."""

    @property
    def name(self) -> str:
        """The identifier stored with each prediction. Tickets are reclassified when it changes."""

    def classify(self, tickets: DataFrame) -> DataFrame:
        """Add ``PREDICTION_COLUMNS`` to silver tickets, using only ``TEXT_COLUMN`` and ``CONTEXT_COLUMNS``."""


@dataclass(frozen=True)
class FallbackClassifier:
    """Falls back to a cheap classifier wherever ``primary`` returns a null topic.

    These predictions record the fallback's name in ``_classifier``, so the next run retries the primary.
    """

    primary: Classifier
    fallback: Classifier

    @property
    def name(self) -> str:
        return self.primary.name

    def classify(self, tickets: DataFrame) -> DataFrame:
        def tag_prediction(classifier: Classifier) -> Column:
            return F.struct(
                *PREDICTION_COLUMNS, F.lit(classifier.name).alias("_classifier")
            )

        primary_df = (
            self.primary.classify(tickets)
            .withColumn("_first", tag_prediction(self.primary))
            .drop(*PREDICTION_COLUMNS, "_classifier")
        )
        prediction = F.when(F.isnotnull("_first.topic"), F.col("_first")).otherwise(
            tag_prediction(self.fallback)
        )
        classified_df = (
            self.fallback.classify(primary_df)
            .withColumn("_first", prediction)
            .drop(*PREDICTION_COLUMNS)
        )
        return classified_df.select("*", "_first.*").drop("_first")
