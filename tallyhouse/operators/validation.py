"""Validate raw rows against their feed's rules, and cast valid rows to their declared types.

Everything here is a filter or a projection, so it fuses with the scan and works on streams too. It runs on
every raw row, so the expressions are kept small: the JVM won't JIT-compile a generated method above 8 KB.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed, Field
from tallyhouse.functions.casts import converted, matches_type_format
from tallyhouse.functions.columns import all_of, built_once
from tallyhouse.functions.text import is_blank, matches_trimmed, trimmed

ERRORS_COLUMN = "_validation_errors"
MISSING_REQUIRED = "missing_required"
INVALID_ENUM = "invalid_enum"
INVALID_TYPE = "invalid_type"


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A check on a single column. ``broken`` is true when the check fails, and is never null."""

    name: str
    column: str
    broken: Column

    @property
    def offending_value(self) -> Column:
        return F.lit("") if self.name == MISSING_REQUIRED else trimmed(self.column)

    @property
    def message(self) -> Column:
        separator = "" if self.name == MISSING_REQUIRED else "="
        return F.concat(
            F.lit(f"{self.name}:{self.column}{separator}"), self.offending_value
        )


@built_once
def rules(feed: Feed) -> tuple[ValidationRule, ...]:
    """Return a feed's rules in reporting order: required columns, then enums, then types."""
    ordered_fields = [
        feed.field(name) for name in dict.fromkeys([*feed.list_order, *feed.columns])
    ]
    enum_fields = [field for field in ordered_fields if field.allowed]
    typed_fields = [
        field for field in feed.fields if field.type != "string" and not field.allowed
    ]
    return (
        *(
            ValidationRule(MISSING_REQUIRED, field.name, _is_blank(field))
            for field in feed.fields
            if field.required
        ),
        *(
            ValidationRule(
                INVALID_ENUM, field.name, ~_is_blank(field) & ~_is_valid_value(field)
            )
            for field in enum_fields
        ),
        *(
            ValidationRule(
                INVALID_TYPE, field.name, ~_is_blank(field) & ~_is_valid_value(field)
            )
            for field in typed_fields
        ),
    )


@built_once
def is_valid(feed: Feed) -> Column:
    """Check whether a row passes all :func:`rules`, using one condition per column. The result is never null."""
    conditions = []
    for field in feed.fields:
        if not field.allowed and field.type == "string":
            conditions += [~_is_blank(field)] if field.required else []
        elif field.required:
            conditions.append(F.isnotnull(field.name) & _is_valid_value(field))
        else:
            conditions.append(_is_blank(field) | _is_valid_value(field))
    return all_of(conditions)


def get_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return typed valid rows, with enum values trimmed, blank optional values null and free text unchanged."""
    return (
        _add_missing_columns(raw, feed)
        .filter(is_valid(feed))
        .withColumns(_typed_columns(feed))
    )


def get_typed_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each row's key, typed as in :func:`get_valid_rows` but without the cost of validation."""
    return (
        _add_missing_columns(raw, feed)
        .withColumns(_typed_columns(feed))
        .select(*feed.key)
    )


def get_invalid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid rows with their raw values, listing every failed rule in ``_validation_errors``."""
    return (
        _add_missing_columns(raw, feed)
        .filter(~is_valid(feed))
        .withColumn(ERRORS_COLUMN, _validation_errors(feed))
    )


def _add_missing_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    existing_columns = set(raw.columns)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in feed.columns
        if name not in existing_columns
    }
    return raw.withColumns(missing_columns) if missing_columns else raw


@built_once
def _validation_errors(feed: Feed) -> Column:
    # array_compact has no codegen support, which keeps this long, rarely needed expression out of the scan loop.
    return F.array_join(
        F.array_compact(
            F.array(*(F.when(rule.broken, rule.message) for rule in rules(feed)))
        ),
        ";",
    )


@built_once
def _is_blank(field: Field) -> Column:
    return is_blank(field.name)


@built_once
def _is_valid_value(field: Field) -> Column:
    """Check whether the trimmed value is an allowed enum value or, for other fields, matches the type's format."""
    if not field.allowed:
        return matches_type_format(field.name, field.type)
    return _is_exact_allowed_value(field) | matches_trimmed(
        field.name, "|".join(map(re.escape, field.allowed))
    )


@built_once
def _is_exact_allowed_value(field: Field) -> Column:
    """Check for an exact enum match. This fast path avoids trimming for nearly all values."""
    return F.array_contains(F.lit(list(field.allowed)), F.col(field.name))


@built_once
def _typed_columns(feed: Feed) -> dict[str, Column]:
    columns = {}
    for field in feed.fields:
        value = F.col(field.name)
        if field.type != "string":
            columns[field.name] = converted(value, field.type)
        elif field.allowed:
            columns[field.name] = F.when(_is_exact_allowed_value(field), value).when(
                trimmed(value) != "", trimmed(value)
            )
        elif not field.required:
            columns[field.name] = F.when(~_is_blank(field), value)
    return columns
