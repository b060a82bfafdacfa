"""Schemas and validation rules for the five source feeds.

These declarations drive all feed loading, validation, type casting and masking.
"""

from dataclasses import dataclass, replace
from typing import Self

# Lineage columns for raw rows. A greater batch ID means a newer batch; the others locate the row within its batch.
BATCH_ID = "_batch_id"
POSITION_COLUMNS = ("_file_id", "_source_file", "_line_no")
LINEAGE_COLUMNS = (*POSITION_COLUMNS, BATCH_ID)
LINEAGE_SCHEMA = (
    "_file_id bigint, _source_file string, _line_no bigint, _batch_id string"
)
LOADED_AT = "_loaded_at"
EXTRA_COLUMNS = "_extra_columns"
LATE_DROP_SUFFIX = "_late_arrivals"


@dataclass(frozen=True)
class Field:
    """A source column, ingested as a string and cast to ``type`` after validation.

    ``allowed`` lists the accepted values. ``personal`` is the column's PII category
    (``email`` or ``name``), which determines how it is masked outside bronze.
    """

    name: str
    type: str = "string"
    required: bool = True
    allowed: tuple[str, ...] = ()
    personal: str | None = None


@dataclass(frozen=True)
class Feed:
    """A source entity with its primary key and columns.

    Its silver table is partitioned by ``dated_by`` truncated to ``grain`` (day, week, month or year).
    ``list_order`` sets the reporting order of allowed-value violations, which defaults to column order.
    Undeclared columns may contain PII, so they propagate beyond bronze only if ``keeps_unknown_columns`` is set.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str
    grain: str = "month"
    list_order: tuple[str, ...] = ()
    keeps_unknown_columns: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{field.name} string" for field in self.fields)

    @property
    def typed_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def provenance(self) -> dict[str, str]:
        """Ingestion metadata columns retained in silver and quarantine, mapped to their types."""
        return {LOADED_AT: "timestamp"} | (
            {EXTRA_COLUMNS: "map<string, string>"} if self.keeps_unknown_columns else {}
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def with_field(self, name: str, **changes: object) -> Self:
        """Return a copy of the feed with ``changes`` applied to the named field."""
        new_field = replace(self.field(name), **changes)
        return replace(
            self,
            fields=tuple(
                new_field if field.name == name else field for field in self.fields
            ),
        )


EVENT_NAMES = (
    "signup",
    "login",
    "create_project",
    "upload_asset",
    "generate_asset",
    "invite_collaborator",
    "publish",
)
PLAN_TIERS = ("starter", "professional", "enterprise", "trial")

EVENTS = Feed(
    name="app_events",
    key=("event_id",),
    dated_by="event_ts",
    grain="day",
    fields=(
        Field("event_id"),
        Field("event_ts", "timestamp"),
        Field("user_id"),
        Field("workspace_id"),
        Field("event_name", allowed=EVENT_NAMES),
        Field("project_id", required=False),
        Field("asset_type", required=False, allowed=("image", "video", "document")),
        Field("experiment_id", required=False),
        Field("event_value", "bigint", required=False),
    ),
)

USERS = Feed(
    name="users_workspaces",
    key=("user_id",),
    dated_by="signup_date",
    grain="year",
    fields=(
        Field("user_id"),
        Field("email", personal="email"),
        Field("full_name", personal="name"),
        Field("workspace_id"),
        Field("workspace_name"),
        Field("role", allowed=("admin", "owner", "editor", "analyst")),
        Field("region", allowed=("APAC", "EMEA", "NA")),
        Field("acquisition_channel"),
        Field("signup_date", "date"),
        Field("is_enterprise", "boolean", required=False, allowed=("true", "false")),
    ),
)

SUBSCRIPTIONS = Feed(
    name="subscriptions",
    key=("subscription_id",),
    dated_by="start_date",
    grain="year",
    fields=(
        Field("subscription_id"),
        Field("workspace_id"),
        Field("plan_tier", allowed=PLAN_TIERS),
        Field("status", allowed=("active", "past_due", "cancelled")),
        Field("seats", "bigint"),
        Field("start_date", "date"),
        Field("renewal_date", "date"),
        Field("monthly_recurring_revenue", "bigint"),
    ),
)

ASSIGNMENTS = Feed(
    name="experiments",
    key=("experiment_id", "user_id"),
    dated_by="assigned_at",
    fields=(
        Field("experiment_id"),
        Field("workspace_id"),
        Field("user_id"),
        Field("experiment_name"),
        Field("variant", allowed=("control", "variant_a", "variant_b")),
        Field("assigned_at", "timestamp"),
    ),
)

TICKETS = Feed(
    name="support_feedback",
    key=("ticket_id",),
    dated_by="created_at",
    fields=(
        Field("ticket_id"),
        Field("created_at", "timestamp"),
        Field("user_id"),
        Field("workspace_id"),
        Field(
            "product_area",
            allowed=("editor", "billing", "collaboration", "onboarding", "analytics"),
        ),
        Field("priority", allowed=("low", "medium", "high")),
        Field("resolution_status", allowed=("open", "resolved", "escalated")),
        Field("feedback_text"),
        Field("user_comment", required=False),
    ),
    list_order=("priority", "resolution_status", "product_area"),
)

FEEDS = (EVENTS, USERS, SUBSCRIPTIONS, ASSIGNMENTS, TICKETS)
