"""Tests for cleaning raw rows into silver and quarantine rows. All personal data is synthetic."""

from tallyhouse.feeds import EVENTS, TICKETS, USERS, Feed, Field
from tallyhouse.operators.cleaning import quarantined_rows, silver_rows
from tallyhouse.operators.validation import (
    ERRORS_COLUMN,
    get_invalid_rows,
    get_valid_rows,
)
from tests.rows import make_event, make_df, raw, make_ticket, tuples

NOON = "2026-03-02T12:00:00Z"


def test_reports_all_errors_ordered_by_type_then_feed_definition(spark):
    invalid_ticket = make_ticket(
        "\t", "", created_at=" soon ", product_area="Editor", priority=" urgent "
    )
    [(errors,)] = tuples(
        get_invalid_rows(raw(spark, TICKETS, invalid_ticket), TICKETS), ERRORS_COLUMN
    )
    assert errors.split(";") == [
        "missing_required:ticket_id",
        "missing_required:feedback_text",
        "invalid_enum:priority=urgent",
        "invalid_enum:product_area=Editor",
        "invalid_type:created_at=soon",
    ]


def test_missing_column_is_treated_as_blank(spark):
    raw_df = raw(spark, EVENTS, make_event("E1", NOON))
    assert get_valid_rows(raw_df.drop("asset_type", "event_value"), EVENTS).count() == 1
    assert tuples(get_invalid_rows(raw_df.drop("user_id"), EVENTS), ERRORS_COLUMN) == [
        ("missing_required:user_id",)
    ]


def test_validation_trims_enum_values_but_not_ids(spark):
    padded_event = make_event(
        " E1", NOON, " publish ", project_id="\t", asset_type=" ", event_value=" +3 "
    )
    columns = ("event_id", "event_name", "project_id", "asset_type", "event_value")
    assert tuples(
        get_valid_rows(raw(spark, EVENTS, padded_event), EVENTS), *columns
    ) == [(" E1", "publish", None, None, 3)]


def test_deduplication_keeps_first_row_of_latest_batch_and_ignores_invalid_updates(
    spark,
):
    raw_df = raw(
        spark,
        EVENTS,
        make_event("E1", NOON, "signup", batch_id="1", project_id="P1"),
        make_event("E1", NOON, "publish", batch_id="2"),
        make_event("E1", NOON, "login", batch_id="2"),
        make_event("E1", NOON, "export", batch_id="3"),
    )
    assert tuples(
        silver_rows(raw_df, EVENTS), "event_name", "project_id", "_batch_id"
    ) == [("publish", None, "2")]


def test_quarantine_keeps_duplicates_and_masks_pii(spark):
    user = {
        "user_id": "U1",
        "email": "mira@example.org",
        "full_name": "Mira Okoye",
        "line_no": 1,
    }
    quarantined_df = quarantined_rows(raw(spark, USERS, user, user), USERS)
    assert (
        tuples(quarantined_df, "email", "full_name")
        == [("m***@example.org", "user_u1")] * 2
    )


def test_new_feed_is_validated_from_its_definition_alone(spark):
    fields = (
        Field("id"),
        Field("due", "date"),
        Field("unit", required=False, allowed=("a.b", "c+")),
    )
    invoices_feed = Feed("invoices", ("id",), fields, dated_by="due")
    raw_df = make_df(
        spark,
        "id string, due string, unit string",
        ("1", "2026-01-31", " c+"),
        ("2", "2026-01-31", "axb"),
    )
    assert tuples(get_valid_rows(raw_df, invoices_feed)) == [("1", "2026-01-31", "c+")]
