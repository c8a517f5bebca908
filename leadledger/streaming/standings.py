"""Current status milestones per counsel and advertising balances per member.

These are streaming aggregations with one row of state per counsel or member. Each micro-batch
upserts only the rows that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.operators.ledger import ad_balances
from leadledger.operators.lifecycle import LOG_ORDER, milestone_aggregates
from leadledger.sources.store import StoredTable
from leadledger.streaming.runner import start


def track_status_milestones(
    log: DataFrame, table: StoredTable, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each counsel's first payout-pending time, last cancellation and latest status.

    Every aggregate is a min or max, so duplicate log rows do not affect the result.
    """
    latest_entry = F.max(F.struct(*LOG_ORDER, "new_counsel_status"))
    milestones = log.groupBy("counsel_id").agg(
        *milestone_aggregates(),
        latest_entry["new_counsel_status"].alias("last_status"),
        latest_entry["created_at"].alias("last_at"),
    )
    return start(
        milestones,
        table,
        lambda batch_df, _: table.upsert(batch_df, ["counsel_id"]),
        pace,
    )


def track_ad_balances(
    ledger: DataFrame, table: StoredTable, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each member's advertising balance and lifetime spend.

    A late entry with a lower ID counts toward the spend but does not change the balance.
    """
    balances = ad_balances(ledger)
    return start(
        balances, table, lambda batch_df, _: table.upsert(batch_df, ["user_id"]), pace
    )
