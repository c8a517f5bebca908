"""Join counsels to their customers, members and managers, and apply report exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.config import CURRENT, Policy
from leadledger.functions.basics import all_of, is_live, is_true
from leadledger.sources.tables import Tables


def _select_member_columns(tables: Tables) -> DataFrame:
    """Select member columns, aliased to avoid name collisions with counsel columns."""
    return tables["users"].select(
        F.col("id").alias("member_id"),
        F.col("user_id").alias("member_login"),
        F.col("user_name").alias("member_name"),
        F.col("phone").alias("member_phone"),
        F.col("manager_id").alias("member_manager_id"),
        F.col("is_deleted").alias("member_withdrawn"),
        F.col("created_at").alias("signed_up_at"),
        "business_type",
        "business_sub_type",
        "business_card_status",
        "primary_affiliation",
        "secondary_affiliation",
        "sales_channel_id",
        "is_associate",
        "is_performance_exclude",
    )


def with_manager(df: DataFrame, tables: Tables, role: str) -> DataFrame:
    """Left-join managers on ``<role>_id``, adding ``<role>`` (the name) and ``<role>_exists``."""
    managers = tables["manager"].select(
        F.col("id").alias(f"{role}_id"),
        F.col("name").alias(role),
        F.lit(True).alias(f"{role}_exists"),
    )
    return df.join(managers, f"{role}_id", "left")


def with_member(counsels: DataFrame, tables: Tables) -> DataFrame:
    """Add each counsel's referring member; ``member_id`` is null if there is no match."""
    return counsels.join(
        _select_member_columns(tables), F.col("user_id") == F.col("member_id"), "left"
    )


def with_parties(counsels: DataFrame, tables: Tables) -> DataFrame:
    """Add each counsel's customer, member and manager, with nulls where there is no match."""
    customers = tables["policyholder"].select(
        "customer_id",
        "customer_name",
        F.col("customer_phone_number").alias("customer_phone"),
        "is_marketing_agreed",
        F.col("is_deleted").alias("customer_deleted"),
        F.lit(True).alias("customer_exists"),
    )
    enriched = with_member(counsels.join(customers, "customer_id", "left"), tables)
    return with_manager(enriched, tables, "counsel_manager")


def managers_differ() -> Column:
    """Return whether the counsel's manager and the member's manager both exist and differ."""
    both_exist = F.col("counsel_manager_exists") & F.col("member_manager_exists")
    return is_true(
        both_exist & (F.col("counsel_manager_id") != F.col("member_manager_id"))
    )


def _is_test_account(name_column: str) -> Column:
    return is_true(F.col(name_column).contains(codes.TEST_NAME_MARKER))


def _card_is_rejected(policy: Policy) -> Column:
    return F.col("business_card_status").eqNullSafe(policy.rejected_card)


def _counts_for_performance(policy: Policy) -> Column:
    return (
        ~is_true("is_performance_exclude")
        if policy.performance_exclusion
        else F.lit(True)
    )


def party_requirements(policy: Policy = CURRENT) -> dict[str, Column]:
    """Return the predicates a ``with_parties`` row must satisfy, keyed by exclusion reason.

    They are applied after the joins. Filtering out an excluded member first would make their
    counsels appear to have no member, and counsels without a member are included in reports.
    """
    no_member = F.col("member_id").isNull()
    has_customer = F.col("customer_exists").isNotNull()
    passes_card_check = ~_card_is_rejected(policy)
    if policy.strict_nulls:
        passes_card_check &= F.col("business_card_status").isNotNull()
    return {
        "no_customer": has_customer & is_live("customer_deleted", policy.strict_nulls),
        "member_withdrawn": no_member
        | is_live("member_withdrawn", policy.strict_nulls),
        "card_rejected": no_member | passes_card_check,
        "performance_excluded": _counts_for_performance(policy),
        "test_manager": ~_is_test_account("counsel_manager"),
    }


def reportable_deals(
    counsels: DataFrame, tables: Tables, policy: Policy = CURRENT
) -> DataFrame:
    """Return counsels that qualify for contract and cancellation reports, with their parties."""
    return with_parties(counsels, tables).filter(
        all_of(party_requirements(policy).values())
    )


def reportable_members(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    """Return members for the member reports, including withdrawn ones, with their managers."""
    return with_manager(
        _select_member_columns(tables), tables, "member_manager"
    ).filter(
        ~_card_is_rejected(policy)
        & _counts_for_performance(policy)
        & ~_is_test_account("member_manager")
    )
