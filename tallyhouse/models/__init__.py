"""Models for ticket classification, theme discovery, churn prediction and usage segmentation."""
