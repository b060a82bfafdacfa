"""Support ticket classification, topic trends and text analysis."""
