"""Schemas of the operational database's tables: columns, keys and declared constraints.

The source enforces few of its constraints, so every field is read as nullable. Primary keys,
foreign keys and NOT NULL constraints are validated by data quality checks instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TINYINT = ByteType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

# Types that are serialized as strings in dumps and extracts.
EXPORTED_AS_TEXT = (BOOLEAN, DATE, TIME)


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        required: Whether the source declares the column NOT NULL.
        parent: The referenced table, if the column is a foreign key.
        added_later: Whether the column is missing from older dumps of the table.
    """

    name: str
    type: DataType = TEXT
    required: bool = False
    parent: str | None = None
    added_later: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the key.

    Attributes:
        updated_at: The last-updated timestamp column, or None for insert-only tables.
        delete_flag: The soft-delete column, if the table has one.
    """

    name: str
    fields: tuple[Field, ...]
    updated_at: str | None = "updated_at"
    delete_flag: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_primary_key(self) -> bool:
        """Whether the source database enforces the primary key."""
        return self.fields[0].required

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def insert_only(self) -> bool:
        return self.updated_at is None


_UPDATED_AT = Field("updated_at", TIME)
_CREATED_AT = Field("created_at", TIME, required=True)
_IS_DELETED = Field("is_deleted", BOOLEAN, required=True)

# Column names, types and order below match the operational database.
COUNSELS = TableSpec(
    "counsel_application",
    (
        Field("counsel_id", BIGINT, required=True),
        Field("customer_id", BIGINT, required=True, parent="policyholder"),
        Field("user_id", BIGINT, parent="users"),
        Field("channel_path"),
        Field("counsel_status", required=True),
        Field("product_type", required=True),
        Field("subscription_type"),
        Field("vehicle_type"),
        Field("vehicle_usage_code"),
        Field("ownership_type"),
        Field("insurance_type"),
        Field("join_insurer_code"),
        Field("insurance_end_dt", DATE),
        Field("join_completed_at", TIME),
        Field("gift_id", BIGINT, parent="gift"),
        Field("gift_quantity", INT),
        Field("counsel_manager_id", BIGINT, parent="manager"),
        Field("is_renewal", BOOLEAN, required=True),
        Field("renewal_origin_counsel_id", BIGINT, parent="counsel_application"),
        _IS_DELETED,
        _UPDATED_AT,
        _CREATED_AT,
        Field("is_self_family_contract", BOOLEAN, added_later=True),
    ),
    delete_flag="is_deleted",
)

VEHICLES = TableSpec(
    "counsel_vehicle",
    (
        Field("counsel_vehicle_id", BIGINT, required=True),
        Field("counsel_id", BIGINT, required=True, parent="counsel_application"),
        Field("counsel_vehicle_number"),
        Field("license_plate_number"),
        Field("vin"),
        Field("registration_type"),
        Field("vehicle_additional_info"),
        Field("contract_amount", BIGINT),
        Field("review_id", BIGINT),
        Field("exist_insurer_code"),
        Field("exist_insurance_end_dt", DATE),
        _IS_DELETED,
        _UPDATED_AT,
        _CREATED_AT,
    ),
    delete_flag="is_deleted",
)

STATUS_LOG = TableSpec(
    "counsel_status_log",
    (
        Field("log_id", BIGINT, required=True),
        Field("counsel_id", BIGINT, required=True, parent="counsel_application"),
        Field("customer_id", BIGINT, required=True, parent="policyholder"),
        Field("manager_id", BIGINT, required=True, parent="manager"),
        Field("previous_counsel_status"),
        Field("new_counsel_status", required=True),
        Field("log_type", required=True),
        Field("description"),
        _CREATED_AT,
    ),
    updated_at=None,
)

LEDGER = TableSpec(
    "ad_point_transactions",
    (
        Field("id", BIGINT, required=True),
        Field("counsel_id", BIGINT, parent="counsel_application"),
        Field("counsel_vehicle_id", BIGINT, required=True, parent="counsel_vehicle"),
        Field("user_id", BIGINT, required=True, parent="users"),
        Field("type", required=True),
        Field("status", required=True),
        Field("amount", BIGINT, required=True),
        Field("customer_id", BIGINT, parent="policyholder"),
        Field("customer_name"),
        Field("customer_phone_number"),
        Field("remaining_amount", BIGINT, required=True),
        Field("source", required=True),
        _UPDATED_AT,
        _CREATED_AT,
    ),
)

# Here user_id is the login name. In every other table, user_id is a foreign key to this table's id.
MEMBERS = TableSpec(
    "users",
    (
        Field("id", BIGINT, required=True),
        Field("user_id", required=True),
        Field("user_name", required=True),
        Field("role", required=True),
        Field("phone", required=True),
        Field("email"),
        Field("business_type", required=True),
        Field("business_sub_type"),
        Field("referral_code"),
        Field("ad_point", BIGINT, required=True),
        Field("business_card_id", BIGINT),
        Field("business_card_status", required=True),
        Field("primary_affiliation"),
        Field("secondary_affiliation"),
        Field("sido_code"),
        Field("sigungu_code"),
        Field("manager_id", BIGINT, parent="manager"),
        Field("is_associate", BOOLEAN, required=True),
        Field("join_at", TIME, required=True),
        _IS_DELETED,
        Field("deleted_at", TIME),
        Field("sales_channel_id", BIGINT, parent="common_code"),
        Field("update_at", TIME, required=True),
        _CREATED_AT,
        Field("is_performance_exclude", BOOLEAN, added_later=True),
    ),
    updated_at="update_at",
    delete_flag="is_deleted",
)

CUSTOMERS = TableSpec(
    "policyholder",
    (
        Field("customer_id", BIGINT, required=True),
        Field("customer_number", required=True),
        Field("customer_type"),
        Field("customer_name"),
        Field("customer_phone_number"),
        Field("customer_phone_type"),
        Field("customer_sub_phone_number"),
        Field("customer_sub_phone_type"),
        Field("customer_gender_code"),
        Field("customer_manager_id", BIGINT, parent="manager"),
        Field("is_marketing_agreed", BOOLEAN),
        Field("marketing_agreed_at", TIME),
        _IS_DELETED,
        _UPDATED_AT,
        _CREATED_AT,
    ),
    delete_flag="is_deleted",
)

MANAGERS = TableSpec(
    "manager",
    (
        Field("id", BIGINT, required=True),
        Field("email", required=True),
        Field("name", required=True),
        Field("phone"),
        Field("employee_number", required=True),
        Field("employment_status", required=True),
        Field("manager_role"),
        Field("is_active", BOOLEAN, required=True),
        _UPDATED_AT,
        _CREATED_AT,
    ),
)

CODES = TableSpec(
    "common_code",
    (
        Field("code_id", BIGINT),
        Field("group_code", required=True),
        Field("common_code"),
        Field("common_code_name", required=True),
        Field("parent_code_id", BIGINT, parent="common_code"),
        Field("code_depth", TINYINT, required=True),
        Field("sort_number", INT, required=True),
        Field("is_active", BOOLEAN, required=True),
        Field("active_start_dt", DATE),
        Field("active_end_dt", DATE),
        Field("code_description"),
        Field("is_delete", BOOLEAN, required=True),
        Field("delete_at", TIME),
        _UPDATED_AT,
        _CREATED_AT,
    ),
    delete_flag="is_delete",
)

REQUESTS = TableSpec(
    "comparison_request",
    (
        Field("request_id", BIGINT, required=True),
        Field("counsel_id", BIGINT, required=True, parent="counsel_application"),
        Field("manager_id", BIGINT, required=True, parent="manager"),
        Field("message_content"),
        Field("request_status", required=True),
        _UPDATED_AT,
        _CREATED_AT,
    ),
)

REQUEST_VEHICLES = TableSpec(
    "comparison_request_vehicle",
    (
        Field("request_vehicle_id", BIGINT, required=True),
        Field("request_id", BIGINT, required=True, parent="comparison_request"),
        Field("counsel_vehicle_id", BIGINT, required=True, parent="counsel_vehicle"),
        Field("counsel_vehicle_number"),
        Field("owner_name", required=True),
        Field("owner_gender_code"),
        Field("owner_type", required=True),
        Field("license_plate_number"),
        Field("vin"),
        Field("vehicle_additional_info"),
        _CREATED_AT,
    ),
    updated_at=None,
)

ESTIMATES = TableSpec(
    "comparison_estimate",
    (
        Field("estimate_id", BIGINT, required=True),
        Field(
            "request_vehicle_id",
            BIGINT,
            required=True,
            parent="comparison_request_vehicle",
        ),
        Field("counsel_id", BIGINT, required=True, parent="counsel_application"),
        Field("parent_estimate_id", BIGINT, parent="comparison_estimate"),
        Field("manager_id", BIGINT, required=True, parent="manager"),
        Field("vehicle_name", required=True),
        Field("owner_name", required=True),
        Field("driver_range", required=True),
        Field("coverage_info", required=True),
        Field("insurer_amounts", required=True),
        _CREATED_AT,
    ),
    updated_at=None,
)

GIFTS = TableSpec(
    "gift",
    (
        Field("gift_id", BIGINT),
        Field("gift_name", required=True),
        Field("is_active", BOOLEAN, required=True),
        Field("updated_at", TIME, required=True),
        _CREATED_AT,
    ),
)

PERMISSIONS = TableSpec(
    "permission",
    (
        Field("id", BIGINT),
        Field("permission_name", required=True),
        _UPDATED_AT,
        _CREATED_AT,
    ),
)

MANAGER_PERMISSIONS = TableSpec(
    "manager_permission",
    (
        Field("id", BIGINT),
        Field("manager_id", BIGINT, required=True, parent="manager"),
        Field("permission_id", BIGINT, required=True, parent="permission"),
        _CREATED_AT,
    ),
    updated_at=None,
)

# Raw extract of changed counsels. Booleans, dates and timestamps are still strings.
COUNSEL_EXTRACT = TableSpec(
    "counsel_extract",
    (
        Field("extract_id", BIGINT, required=True),
        Field("batch_date", DATE, required=True),
        *(
            replace(field, type=TEXT) if field.type in EXPORTED_AS_TEXT else field
            for field in COUNSELS.fields
        ),
    ),
)

# The review centre's decisions on signed vehicles, including revisions.
REVIEW_DECISIONS = TableSpec(
    "review_decision",
    (
        Field("decision_id", BIGINT, required=True),
        Field("counsel_vehicle_id", BIGINT, required=True, parent="counsel_vehicle"),
        Field("decision"),
        Field("verdict_seen"),
        Field("reviewer_id", BIGINT, parent="manager"),
        Field("remark"),
        Field("decided_at", TIME, required=True),
        _CREATED_AT,
    ),
    updated_at=None,
)

# Tables that are loaded and validated by default.
SOURCE_TABLES = (
    COUNSELS,
    VEHICLES,
    STATUS_LOG,
    LEDGER,
    MEMBERS,
    CUSTOMERS,
    MANAGERS,
    CODES,
    REQUESTS,
    REQUEST_VEHICLES,
    ESTIMATES,
)

# No report reads the last three tables, so they are loaded and validated only on request.
ALL_TABLES = (*SOURCE_TABLES, GIFTS, PERMISSIONS, MANAGER_PERMISSIONS)

SPECS = {spec.name: spec for spec in (*ALL_TABLES, COUNSEL_EXTRACT, REVIEW_DECISIONS)}
