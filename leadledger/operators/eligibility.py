"""Evaluate contract vehicles against the eligibility conditions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.config import ALL_TIME, CURRENT, Filters, Mappings, Period, Policy
from leadledger.functions import conditions, labels
from leadledger.functions.basics import all_of, contains_pattern, lookup
from leadledger.functions.conditions import ConditionResult
from leadledger.functions.times import in_period
from leadledger.operators.activity import with_prior_activity
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.dictionary import with_insurer_names
from leadledger.operators.periods import get_contracts_in_period
from leadledger.operators.population import reportable_deals
from leadledger.sources.tables import Tables

# Ordered to match the numbering used by the business.
CONDITIONS = ("activity", "member_type", "usage", "insurer")


def get_vehicles_to_evaluate(
    tables: Tables,
    period: Period = ALL_TIME,
    policy: Policy = CURRENT,
    facts_path: str | None = None,
) -> DataFrame:
    """Return a period's reportable contract vehicles with the columns needed for evaluation."""
    signed = get_contracts_in_period(
        tables, _with_look_back(period, policy), policy, facts_path
    )
    return contract_vehicles(signed, tables, period, policy)


def contract_vehicles(
    signed: DataFrame,
    tables: Tables,
    period: Period = ALL_TIME,
    policy: Policy = CURRENT,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return a period's reportable vehicles for the given contracts, ready for evaluation.

    ``signed`` may contain several snapshots, distinguished by the ``apart`` columns.

    Prior activity is computed before the report filters are applied, because contracts in the
    look-back window and contracts excluded from the report also count as member activity.
    """
    in_scope = signed.filter(in_period("deal_at", _with_look_back(period, policy)))
    with_activity = with_prior_activity(in_scope, policy.look_back, apart)
    reportable = reportable_deals(
        with_activity.filter(in_period("deal_at", period)), tables, policy
    )
    vehicles = with_active_vehicles(reportable, tables["counsel_vehicle"], policy)
    return with_insurer_names(vehicles, tables, policy)


def _with_look_back(period: Period, policy: Policy) -> Period:
    return Period(
        period.start - min(policy.look_back, period.start - datetime.min), period.end
    )


def finding(condition: str) -> ConditionResult:
    """Return the status and text columns that ``evaluate_eligibility`` adds for a condition."""
    return ConditionResult(F.col(f"{condition}_status"), F.col(f"{condition}_text"))


def evaluate_eligibility(vehicles: DataFrame, mappings: Mappings) -> DataFrame:
    """Add each condition's result, the ``verdict``, its ``reasons`` and labels for filtering."""
    checks = (
        conditions.active_member(),
        conditions.check_member_type(mappings),
        conditions.check_private_use(mappings),
        conditions.check_insurer_switch(),
    )
    result_columns = {
        f"{condition}_{field}": column
        for condition, check in zip(CONDITIONS, checks, strict=True)
        for field, column in check._asdict().items()
    }
    results = [finding(condition) for condition in CONDITIONS]
    status = F.col("verdict_status")
    return (
        vehicles.withColumns(result_columns)
        .withColumn("verdict_status", conditions.worst_status(results))
        .withColumns(
            {
                "verdict": lookup(status, codes.VERDICT_LABELS),
                "reasons": conditions.reasons(results, status),
                "member_type": labels.member_type_label(mappings),
            }
        )
    )


def matches_filters(filters: Filters) -> Column:
    """Return whether an evaluated vehicle matches every filter that is set."""
    active_filters = {
        name: value for name, value in vars(filters).items() if value is not None
    }
    return all_of(
        (
            contains_pattern(name, value)
            if name in ("counsel_manager", "member_name")
            else F.col(name) == value
        )
        for name, value in active_filters.items()
    )
