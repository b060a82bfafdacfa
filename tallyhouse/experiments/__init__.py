"""Experiment analysis: post-assignment conversions and statistical inference."""
