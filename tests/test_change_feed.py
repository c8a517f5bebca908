"""The change feed prunes data that cannot affect a verdict without missing any changes."""

from __future__ import annotations

import random
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from leadledger.codes import COMPLETED
from leadledger.config import CURRENT, Policy
from leadledger.plans.warehouse import change_feed
from tests.brokerage import BrokerageBuilder
from tests.building import at, write_tables
from tests.comparing import collect_sorted


class ChangeFeedBuilder(BrokerageBuilder):
    """Build synthetic single-vehicle contracts and an extract of updates to them."""

    def __init__(self, members: int) -> None:
        super().__init__()
        self.tables["counsel_extract"] = []
        for member_id in range(1, members + 1):
            self.member(member_id)

    def contract(
        self, counsel_id: int, member_id: int | None, deal_at: str | None
    ) -> None:
        self.counsel(
            counsel_id,
            member_id,
            COMPLETED,
            [(COMPLETED, "01-01")],
            [("DB", 100)],
            deal_at,
        )

    def change(self, counsel_id: int, day: int, **overrides) -> None:
        """Add the original counsel row, with overrides, to the extract for a January 2026 day."""
        counsels = self.tables["counsel_application"]
        extract = self.tables["counsel_extract"]
        row = (
            next(row for row in counsels if row["counsel_id"] == counsel_id) | overrides
        )
        extract_fields = {
            "extract_id": len(extract),
            "batch_date": date(2026, 1, day),
            "updated_at": f"2026-01-{day:02d} 00:00:00",
            "join_completed_at": row["join_completed_at"]
            and str(row["join_completed_at"]),
        }
        extract.append(row | extract_fields)

    def feed(self, spark, source_dir, **options) -> list[tuple]:
        """Run the change feed and return sorted (day, counsel_id, change_kind) tuples."""
        source = write_tables(source_dir, **self.tables)
        changes_df = change_feed.eligibility_change_feed(spark, source, **options)
        return collect_sorted(
            changes_df.selectExpr("day(batch_date)", "counsel_id", "change_kind")
        )


@pytest.mark.parametrize("policy", [CURRENT, Policy(code_table_labels=True)])
def test_unused_columns_are_pruned_from_versions(spark, tmp_path, policy):
    builder = ChangeFeedBuilder(members=1)
    builder.contract(1, 1, "01-01")
    builder.contract(2, 1, "02-01")
    builder.change(1, 2, is_deleted="1")
    with patch.object(change_feed, "materialize", wraps=change_feed.materialize) as spy:
        assert builder.feed(spark, tmp_path, policy=policy) == [
            (2, 1, "left"),
            (2, 2, "verdict"),
        ]
    plan = spy.call_args.args[0]._jdf.queryExecution().sparkPlan().toString()
    assert "vehicle_usage_code" in plan
    assert "channel_path" not in plan and "gift_id" not in plan


def test_update_does_not_reprocess_all_contracts_of_high_volume_member(spark, tmp_path):
    builder = ChangeFeedBuilder(members=1)
    for i in range(1_000):
        builder.contract(i, 1, f"{at('01-01') + timedelta(hours=8 * i):%m-%d %H:%M}")
    builder.change(500, 2, vehicle_usage_code="COMMERCIAL")
    with patch.object(
        change_feed, "contract_vehicles", wraps=change_feed.contract_vehicles
    ) as spy:
        assert builder.feed(spark, tmp_path) == [(2, 500, "verdict")]
    # The updated contract plus the first and last of three time buckets, before and after the batch.
    assert spy.call_args.args[0].count() <= 14


@pytest.mark.parametrize("look_back_days", [10, 60])
def test_feed_captures_all_prior_activity_changes(spark, tmp_path, out, look_back_days):
    rng = random.Random(1)
    builder = ChangeFeedBuilder(30)
    look_back = timedelta(days=look_back_days)

    def random_deal():
        """Draw (member_id, timestamp) with frequent ties, exact look-back gaps and some nulls."""
        ts = at("01-01") + timedelta(
            days=5 * rng.randrange(70), seconds=rng.randrange(2)
        )
        member_id = rng.choice([None, 1, 2, *rng.sample(range(3, 31), 5)])
        return member_id, ts if rng.random() < 0.95 else None

    def has_prior_activity(member_id, ts):
        deal_times = (t for m, t in deals.values() if m == member_id and t)
        return member_id and any(
            ts - look_back <= other_ts < ts for other_ts in deal_times
        )

    def compute_verdicts():
        return {
            counsel_id: has_prior_activity(*deal)
            for counsel_id, deal in deals.items()
            if deal[1]
        }

    deals = {counsel_id: random_deal() for counsel_id in range(500)}
    expected = []
    for counsel_id, (member_id, ts) in deals.items():
        builder.contract(counsel_id, member_id, ts and f"{ts:%m-%d %H:%M:%S}")
    for day in range(2, 8):
        before = compute_verdicts()
        for counsel_id in rng.sample(range(500), 40):
            member_id, ts = deals[counsel_id] = random_deal()
            builder.change(counsel_id, day, user_id=member_id, join_completed_at=ts)
        after = compute_verdicts()
        for key in {key for key, _ in before.items() ^ after.items()}:
            kind = (
                "entered"
                if key not in before
                else "left" if key not in after else "verdict"
            )
            expected.append((day, key, kind))
        if day in (4, 7):
            options = {"policy": Policy(look_back_days=look_back_days), "out_dir": out}
            assert builder.feed(spark, tmp_path / str(day), **options) == sorted(
                expected
            )


def test_duplicate_counsel_rows_are_evaluated_together(spark, tmp_path):
    builder = ChangeFeedBuilder(members=1)
    for counsel_id in (1, 2, 3):
        builder.contract(counsel_id, 1, f"01-10 0{counsel_id}:00")
    builder.tables["counsel_application"].append(
        builder.tables["counsel_application"][1]
    )
    builder.change(2, 2, join_completed_at=at("12-01"))
    builder.change(2, 3, is_deleted="1")
    builder.contract(4, 1, "06-01")
    builder.change(4, 3, is_deleted="1")
    # An update replaces only one duplicate, so the other keeps the vehicle in the report.
    assert builder.feed(spark, tmp_path) == [(3, 4, "left")]
