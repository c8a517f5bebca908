"""A small synthetic brokerage dataset in which each counsel exercises one business rule."""

from __future__ import annotations

from leadledger.codes import CANCELLED, COMPLETED, PENDING, QUOTING
from tests.building import at


class BrokerageBuilder:
    """Builds source tables for tests, one member or counsel at a time."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {
            "manager": [
                {"id": 1, "name": "Kim"},
                {"id": 2, "name": "Lee"},
                {"id": 9, "name": "테스트계정"},
            ],
            "policyholder": [
                {
                    "customer_id": 1,
                    "customer_name": "박별솔",
                    "customer_phone_number": "000-1234-5678",
                },
                {"customer_id": 2, "is_deleted": True},
            ],
            "users": [],
            "counsel_application": [],
            "counsel_status_log": [],
            "counsel_vehicle": [],
            "ad_point_transactions": [],
        }

    def member(
        self, member_id: int, category: str = "NEW_CAR_DEALER/DOMESTIC", **overrides
    ) -> None:
        business_type, _, sub_type = category.partition("/")
        defaults = {
            "id": member_id,
            "user_name": f"member {member_id}",
            "business_type": business_type,
            "business_sub_type": sub_type or None,
            "business_card_status": "APPROVED",
            "manager_id": 1,
            "ad_point": 0,
            "created_at": at(f"01-{member_id:02d}"),
        }
        self.tables["users"].append(defaults | overrides)

    def counsel(
        self,
        counsel_id,
        member,
        status,
        history,
        vehicles,
        completed_at=None,
        **overrides,
    ) -> None:
        """Add a counsel with its (status, time) history and (previous insurer, premium) vehicles."""
        defaults = {
            "counsel_id": counsel_id,
            "user_id": member,
            "counsel_status": status,
            "join_completed_at": completed_at and at(completed_at),
            "customer_id": 1,
            "counsel_manager_id": 1,
            "vehicle_usage_code": "PERSONAL",
            "join_insurer_code": "KB",
        }
        self.tables["counsel_application"].append(defaults | overrides)
        for index, (new_status, changed_at) in enumerate(history, start=1):
            self.tables["counsel_status_log"].append(
                {
                    "log_id": counsel_id * 10 + index,
                    "counsel_id": counsel_id,
                    "new_counsel_status": new_status,
                    "created_at": at(changed_at),
                }
            )
        for index, (previous_insurer, premium, *deleted) in enumerate(
            vehicles, start=1
        ):
            self.tables["counsel_vehicle"].append(
                {
                    "counsel_vehicle_id": counsel_id * 10 + index,
                    "counsel_id": counsel_id,
                    "license_plate_number": f"car {counsel_id * 10 + index}",
                    "exist_insurer_code": previous_insurer,
                    "contract_amount": premium,
                    "is_deleted": bool(deleted),
                }
            )


def build_worked_example() -> dict[str, list[dict]]:
    """Build the source tables for which the expected reports were calculated by hand."""
    builder = BrokerageBuilder()
    builder.member(1, ad_point=700)
    builder.member(
        2,
        "NEW_CAR_DEALER/IMPORTED",
        business_card_status=None,
        manager_id=None,
        ad_point=50,
        is_performance_exclude=None,
    )
    builder.member(3, "GA", business_card_status="REJECTED")
    builder.member(4, "NEW_CAR_DEALER", is_deleted=True)
    builder.member(5, "GA", is_performance_exclude=True)
    builder.member(6, "GA", manager_id=9)

    # The first payout-pending entry sets the deal time; only one of two vehicles earns credit.
    history = [(PENDING, "01-01"), (PENDING, "01-05"), (COMPLETED, "01-10")]
    builder.counsel(101, 1, COMPLETED, history, [("DB", 100), ("KB", 200)], "01-10")
    # Exactly 60 days after 101.
    vehicles = [("DB", 300), ("DB", 999, "deleted")]
    self_contract = {"counsel_manager_id": 2, "is_self_family_contract": True}
    builder.counsel(102, 1, PENDING, [(PENDING, "03-01")], vehicles, **self_contract)
    # The deal time falls back to the completion time and ties with 102.
    null_flag = {"is_self_family_contract": None}
    builder.counsel(
        103, 1, COMPLETED, [(COMPLETED, "03-01")], [(None, 400)], "03-01", **null_flag
    )
    # 60 days and one second after 102 and 103.
    commercial = {"vehicle_usage_code": "COMMERCIAL"}
    builder.counsel(
        104,
        1,
        COMPLETED,
        [(PENDING, "04-30 00:00:01")],
        [("KB", 500)],
        "05-05",
        **commercial,
    )
    # No status history.
    builder.counsel(105, 1, COMPLETED, [], [("DB", 600)], "04-01")
    # Not listed because its customer is deleted, but still makes the member active for 107.
    builder.counsel(
        106, 2, COMPLETED, [(PENDING, "02-01")], [("DB", 700)], "02-05", customer_id=2
    )
    unknown_codes = {"vehicle_usage_code": None, "join_insurer_code": "ETC"}
    builder.counsel(
        107, 2, PENDING, [(PENDING, "02-10")], [("DB", 800)], **unknown_codes
    )
    # In order, the member is missing, rejected, withdrawn, excluded, or has a test manager.
    builder.counsel(
        108, None, PENDING, [(PENDING, "02-15")], [("DB", 900)], counsel_manager_id=None
    )
    builder.counsel(109, 3, PENDING, [(PENDING, "02-16")], [("DB", 1000)])
    builder.counsel(110, 4, PENDING, [(PENDING, "02-17")], [("DB", 1100)])
    builder.counsel(111, 5, PENDING, [(PENDING, "02-18")], [("DB", 1200)])
    builder.counsel(112, 6, PENDING, [(PENDING, "02-19")], [("DB", 1300)])
    # Closed by a test manager: in the member's totals, but not in the contract list.
    builder.counsel(
        113, 2, PENDING, [(PENDING, "06-01")], [("DB", 1400)], counsel_manager_id=9
    )
    # 114 is cancelled twice; 115 is cancelled without a log row.
    history = [(PENDING, "02-01"), (CANCELLED, "02-10"), (CANCELLED, "02-20")]
    builder.counsel(114, 1, CANCELLED, history, [("KB", 1500)], "02-03")
    builder.counsel(115, 1, CANCELLED, [], [(None, 1600)])
    # No deal time.
    builder.counsel(116, 1, PENDING, [(QUOTING, "01-15")], [("DB", 1700)])
    # Deleted, so it does not make the member active for 104.
    builder.counsel(
        117, 1, PENDING, [(PENDING, "04-20")], [("DB", 1800)], is_deleted=True
    )

    columns = (
        "id",
        "user_id",
        "type",
        "status",
        "amount",
        "remaining_amount",
        "created_at",
    )
    builder.tables["ad_point_transactions"] = [
        dict(zip(columns, entry, strict=True))
        for entry in [
            (1, 1, "ACCUMULATE", "COMPLETED", 1000, 1000, at("01-03")),
            (2, 1, "WITHDRAW", "COMPLETED", 300, 700, at("01-02")),
            (3, 1, "WITHDRAW", "PENDING", 200, 500, at("01-04")),
            (4, 2, "ACCUMULATE", "COMPLETED", 80, 80, at("01-05")),
            (5, 4, "WITHDRAW", "REJECTED", 10, 0, at("01-06")),
        ]
    ]
    return builder.tables
