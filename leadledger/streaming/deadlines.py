"""Track quote deadlines by matching incoming estimates to request vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.functions.times import interval_literal, in_dates
from leadledger.operators.deadlines import QUOTE_DEADLINE, deadline_outcomes
from leadledger.operators.frames import join_many_to_one
from leadledger.sources.appending import (
    MONTH_COLUMN,
    created_on,
    collect_distinct_dates,
    with_month,
)
from leadledger.sources.store import StoredTable
from leadledger.streaming.runner import open_seen_rows_table, start


def track_quote_deadlines(
    vehicles: DataFrame,
    estimates: DataFrame,
    table: StoredTable,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track how many estimates each request vehicle received within four hours.

    A vehicle counts as overdue until an on-time estimate is seen. Either side may arrive first,
    with unbounded delay, so a stream-stream join could never evict state. Incoming rows go to a
    state table instead, and each micro-batch recomputes only the vehicles it references.
    """
    seen_table = open_seen_rows_table(table)
    columns = ["request_vehicle_id", "created_at"]
    events = vehicles.select(*columns).unionByName(
        estimates.select(*columns, "estimate_id"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_vehicles = related_estimates = batch_df.limit(0)
        created_at = F.col("created_at")
        shifted_times = (
            created_at + interval_literal(QUOTE_DEADLINE * offset)
            for offset in (-1, 0, 1)
        )
        if dates := collect_distinct_dates(batch_df, *shifted_times):
            seen_table.append(with_month(batch_df.distinct()), MONTH_COLUMN)
            vehicle_ids = batch_df.select("request_vehicle_id").distinct()
            candidates = created_on(seen_table, dates)
            related_events = join_many_to_one(
                candidates, vehicle_ids, "request_vehicle_id", "left_semi"
            ).distinct()
            is_estimate = F.col("estimate_id").isNotNull()
            # A vehicle whose deadline falls outside these dates cannot be affected by this batch.
            deadline_in_range = in_dates(
                created_at + interval_literal(QUOTE_DEADLINE), dates
            )
            affected_vehicles = related_events.filter(~is_estimate & deadline_in_range)
            related_estimates = related_events.filter(is_estimate)
        table.upsert(
            deadline_outcomes(affected_vehicles, related_estimates),
            ["request_vehicle_id"],
        )

    return start(events, table, process_batch, pace)
