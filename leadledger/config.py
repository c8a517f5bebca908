"""Job configuration: periods, row policies, code mappings and search filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from leadledger.codes import NEW_CAR_DEALER


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of timezone-naive timestamps."""

    start: datetime = datetime(2000, 1, 1)
    end: datetime = datetime(2100, 1, 1)

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("a period is in wall-clock time and takes no time zone")
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end at {self.end}"
            )


ALL_TIME = Period()


@dataclass(frozen=True)
class Policy:
    """Business rules for one version of the reports.

    Attributes:
        strict_nulls: Drop rows with a null delete flag, and deals whose member has a null card
            status. If false, nulls do not exclude rows.
        rejected_card: The business-card status that counts as a rejection.
        performance_exclusion: Filter out members flagged as excluded from performance reporting.
        require_log: Count a signed counsel as a contract only if it has a status history.
        look_back_days: Number of days a member stays active after a contract.
        code_table_labels: Look up insurer labels in the code table as of the counsel's creation
            time instead of using the built-in mapping.
    """

    strict_nulls: bool = False
    rejected_card: str = "REJECTED"
    performance_exclusion: bool = True
    require_log: bool = True
    look_back_days: int = 60
    code_table_labels: bool = False

    def __post_init__(self) -> None:
        if self.look_back_days < 1:
            raise ValueError("the look-back must be at least one day")

    @property
    def look_back(self) -> timedelta:
        return timedelta(days=self.look_back_days)


CURRENT = Policy()

# Legacy reports filter on the Korean word for "rejected", which the application never stores.
LEGACY = Policy(strict_nulls=True, rejected_card="반려", performance_exclusion=False)


class MemberType(NamedTuple):
    """The label and eligibility of a member type. A ``sub_type`` of None is a wildcard."""

    business_type: str
    sub_type: str | None
    label: str
    eligible: bool


class Grade(NamedTuple):
    """The dealer grade of a member type. A ``sub_type`` of None is a wildcard."""

    business_type: str
    sub_type: str | None
    label: str


def _validate_no_overlaps(rows: Sequence[MemberType | Grade]) -> None:
    """Raise if two rows would match the same member."""
    seen: dict[str, set[str | None]] = {}
    for row in rows:
        sub_types = seen.setdefault(row.business_type, set())
        if sub_types and (row.sub_type is None or sub_types & {None, row.sub_type}):
            raise ValueError(
                f"{row} overlaps another mapping row for {row.business_type}"
            )
        sub_types.add(row.sub_type)


@dataclass(frozen=True)
class Mappings:
    """Code mappings used by the eligibility conditions. Unmapped codes need review.

    Attributes:
        member_types: The known member types. No two may match the same member.
        commercial_usage: For each known vehicle-usage code, whether it means commercial use.
    """

    member_types: Sequence[MemberType] = ()
    commercial_usage: Mapping[str, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_no_overlaps(self.member_types)

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Mappings:
        """Build mappings from a JSON object keyed by attribute, with one object per member type."""
        member_types = tuple(MemberType(**row) for row in data.get("member_types", ()))
        return cls(**{**data, "member_types": member_types})


@dataclass(frozen=True)
class Grades:
    """Dealer grade mappings. Rows must not overlap; unmatched members have no grade."""

    rows: Sequence[Grade] = ()

    def __post_init__(self) -> None:
        _validate_no_overlaps(self.rows)

    @classmethod
    def from_json(cls, data: Sequence[Mapping[str, Any]]) -> Grades:
        """Build grades from a JSON array with one object per grade."""
        return cls(tuple(Grade(**row) for row in data))


# The member types whose codes the business has confirmed. No usage code is confirmed yet.
CONFIRMED_MAPPINGS = Mappings(
    member_types=(
        MemberType(NEW_CAR_DEALER, "DOMESTIC", "신차딜러(국산)", eligible=True),
        MemberType(NEW_CAR_DEALER, "IMPORTED", "신차딜러(수입)", eligible=True),
    )
)

# The outcomes and labels added here are agreed; their codes are placeholders to be configured.
COMPLETED_MAPPINGS = Mappings(
    member_types=(
        *CONFIRMED_MAPPINGS.member_types,
        MemberType("PLANNER", None, "보험설계사", eligible=True),
        MemberType("USED_CAR_DEALER", None, "중고차 딜러", eligible=False),
        MemberType("AGENT", None, "에이전트", eligible=False),
    ),
    commercial_usage={"PERSONAL": False, "COMMERCIAL": True},
)

# The business has five grades but has only defined the first two.
DEFINED_GRADES = Grades(
    (Grade(NEW_CAR_DEALER, "IMPORTED", "G1"), Grade(NEW_CAR_DEALER, "DOMESTIC", "G2"))
)


@dataclass(frozen=True)
class Filters:
    """Optional filters for the eligibility report. None disables a filter.

    The first three match the display label exactly. The two name filters are case-insensitive
    substring matches that support the SQL ``LIKE`` wildcards ``_`` and ``%``.
    """

    verdict: str | None = None
    member_type: str | None = None
    new_insurer: str | None = None
    counsel_manager: str | None = None
    member_name: str | None = None


NO_FILTERS = Filters()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream.

    Attributes:
        every: The trigger interval, such as ``"1 minute"``. If None, the stream processes all
            available files and then stops.
        files_per_batch: Maximum number of files per table in each micro-batch.
    """

    every: str | None = None
    files_per_batch: int = 1_000


AVAILABLE_NOW = TriggerConfig()
