"""Load a period's contracts from the status history or the published contract fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.config import CURRENT, Period, Policy
from leadledger.functions.times import in_period, month_start, timestamp_ntz_literal
from leadledger.operators.lifecycle import contracts, is_contract
from leadledger.sources.tables import Tables

_FACT_COLUMNS = "counsel_id long, deal_at timestamp_ntz, deal_month date"


def get_contracts_in_period(
    tables: Tables,
    period: Period,
    policy: Policy = CURRENT,
    facts_path: str | None = None,
) -> DataFrame:
    """Return the contracts whose ``deal_at`` falls within a period.

    Args:
        facts_path: The ``contract_facts`` directory published by ``contract_fact_table``. If
            set, only the period's monthly partitions are read instead of the full status
            history. Deal times are as of that run: contracts signed since then are missing,
            and contracts cancelled since then are filtered out.
    """
    counsels = tables["counsel_application"]
    is_in_period = in_period("deal_at", period)
    if facts_path is None:
        return contracts(counsels, tables["counsel_status_log"], policy).filter(
            is_in_period
        )
    if not policy.require_log:
        raise ValueError(
            "the contract facts lack the signed counsels without a status history"
        )
    first_month, last_month = (
        month_start(timestamp_ntz_literal(bound))
        for bound in (period.start, period.end)
    )
    deals = (
        counsels.sparkSession.read.schema(_FACT_COLUMNS)
        .parquet(facts_path)
        .filter(F.col("deal_month").between(first_month, last_month) & is_in_period)
        .select("counsel_id", "deal_at", F.lit(True).alias("has_log"))
    )
    return counsels.join(deals, "counsel_id").filter(is_contract(policy))
