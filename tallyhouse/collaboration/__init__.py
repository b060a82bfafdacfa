"""Collaboration graph analysis. Users are linked through projects to avoid generating all user pairs per project."""
