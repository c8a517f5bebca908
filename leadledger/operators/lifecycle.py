"""Derive contracts and cancellations from counsels and their status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.config import CURRENT, Policy
from leadledger.functions.basics import is_live
from leadledger.operators.sequences import SequenceTransform, apply_sequence_transform

# Log ids are not chronological, so they only break ties between equal timestamps.
LOG_ORDER = ("created_at", "log_id")


def transform_status_histories(
    log: DataFrame, transform: SequenceTransform, value: str
) -> DataFrame:
    """Apply a ``sequences`` transform to ``value`` over each counsel's deduplicated log rows."""
    return apply_sequence_transform(log, transform, value, "counsel_id", LOG_ORDER)


def milestone_aggregates() -> list[Column]:
    """Return log aggregates for the first payout-pending and last cancellation timestamps."""

    def transition_time(status: str) -> Column:
        return F.when(F.col("new_counsel_status") == status, F.col("created_at"))

    return [
        F.min(transition_time(codes.PENDING)).alias("pending_at"),
        F.max(transition_time(codes.CANCELLED)).alias("cancelled_at"),
    ]


def status_milestones(log: DataFrame) -> DataFrame:
    """Return ``pending_at`` and ``cancelled_at`` per logged counsel, even if both are null."""
    return log.groupBy("counsel_id").agg(*milestone_aggregates())


def deal_time() -> Column:
    """Return the revenue recognition time: first payout-pending, falling back to completion.

    It is independent of the current status, so completing a contract cannot double-count it.
    """
    return F.coalesce("pending_at", "join_completed_at")


def is_signed() -> Column:
    """Return whether a counsel's current status is payout-pending or completed."""
    return F.col("counsel_status").isin(*codes.SIGNED_STATUSES)


def with_deal_time(counsels: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``pending_at``, ``cancelled_at``, ``deal_at`` and ``has_log`` (true or null)."""
    milestones = status_milestones(log).withColumn("has_log", F.lit(True))
    return counsels.join(milestones, "counsel_id", "left").withColumn(
        "deal_at", deal_time()
    )


def is_contract(policy: Policy = CURRENT) -> Column:
    """Return whether a ``with_deal_time`` row is a contract.

    A contract is currently signed, is not soft-deleted and, if the policy requires it, has a
    status history.
    """
    signed = is_live(strict=policy.strict_nulls) & is_signed()
    return signed & F.col("has_log").isNotNull() if policy.require_log else signed


def contracts(
    counsels: DataFrame, log: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return the counsels that qualify as contracts, with their deal time."""
    return with_deal_time(counsels, log).filter(is_contract(policy))


def cancellations(
    counsels: DataFrame, log: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return non-deleted, currently cancelled counsels, with ``cancelled_at`` if it was logged."""
    cancel_events = log.filter(F.col("new_counsel_status") == codes.CANCELLED)
    cancel_times = status_milestones(cancel_events).select("counsel_id", "cancelled_at")
    is_cancelled = is_live(strict=policy.strict_nulls) & (
        F.col("counsel_status") == codes.CANCELLED
    )
    return counsels.filter(is_cancelled).join(cancel_times, "counsel_id", "left")
