"""The four eligibility conditions for a contract vehicle and their overall verdict."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.codes import FAIL, PASS, UNKNOWN
from leadledger.config import Mappings
from leadledger.functions import labels
from leadledger.functions.basics import case_when, lookup

# Reason messages shown in the eligibility report.
NO_MEMBER = "유치회원 없음"
ACTIVE_MEMBER = "활동회원 Y"
INACTIVE_MEMBER = "활동회원 N"
UNMAPPED_MEMBER_TYPE = "회원유형 미확인(%s/%s)"
NO_USAGE = "차량용도 정보 없음"
PRIVATE_USE = "영업용 아님"
COMMERCIAL_USE = "영업용"
UNMAPPED_USAGE = "차량용도 미확인(%s)"
NO_NEW_INSURER = "새가입보험사 정보 없음"
NO_OLD_INSURER = "기존보험사 정보 없음"
SAME_INSURER = "동일 보험사 갱신"
OTHER_INSURER = "타사 갱신"
REASON_SEPARATOR = " / "


class ConditionResult(NamedTuple):
    """The status of a condition (PASS, FAIL or UNKNOWN) and its reason message."""

    status: Column
    text: Column


def _build_result(
    predicate: Column,
    pass_text: Column | str,
    fail_text: Column | str,
    unknown_text: Column,
) -> ConditionResult:
    """Build a result from a nullable predicate: true is PASS, false is FAIL, null is UNKNOWN."""
    return ConditionResult(
        status=F.when(predicate, PASS).when(~predicate, FAIL).otherwise(UNKNOWN),
        text=F.when(predicate, pass_text)
        .when(~predicate, fail_text)
        .otherwise(unknown_text),
    )


def active_member() -> ConditionResult:
    """Check that the referring member had a prior contract within the look-back window."""
    is_active = F.when(F.col("member_id").isNotNull(), F.col("prev_60d_count") > 0)
    return _build_result(is_active, ACTIVE_MEMBER, INACTIVE_MEMBER, F.lit(NO_MEMBER))


def check_member_type(mappings: Mappings) -> ConditionResult:
    """Check that the member type is eligible. Only ``active_member`` reports a missing member."""
    label = labels.member_type_label(mappings)
    raw_codes = [
        F.coalesce(code, F.lit("-")) for code in ("business_type", "business_sub_type")
    ]
    unmapped_text = F.format_string(UNMAPPED_MEMBER_TYPE, *raw_codes)
    unknown_text = F.when(F.col("member_id").isNotNull(), unmapped_text)
    return _build_result(
        labels.member_type_is_eligible(mappings), label, label, unknown_text
    )


def check_private_use(mappings: Mappings) -> ConditionResult:
    """Check that the counsel's vehicles are not in commercial use."""
    usage = F.col("vehicle_usage_code")
    is_commercial = lookup(usage, mappings.commercial_usage).cast("boolean")
    unknown_text = F.when(usage.isNull(), NO_USAGE).otherwise(
        F.format_string(UNMAPPED_USAGE, usage)
    )
    return _build_result(~is_commercial, PRIVATE_USE, COMMERCIAL_USE, unknown_text)


def check_insurer_switch() -> ConditionResult:
    """Check that the vehicle switched insurers. Only this condition can vary within a contract."""
    new = F.col("join_insurer_code")
    old = F.col("exist_insurer_code")
    unknown_text = F.when(new.isNull(), NO_NEW_INSURER).otherwise(NO_OLD_INSURER)
    return _build_result(new != old, OTHER_INSURER, SAME_INSURER, unknown_text)


def worst_status(results: Sequence[ConditionResult]) -> Column:
    """Return the most severe status, with precedence FAIL > UNKNOWN > PASS."""
    statuses = [result.status for result in results]
    return case_when(
        ((F.lit(status).isin(*statuses), status) for status in (FAIL, UNKNOWN)), PASS
    )


def reasons(results: Sequence[ConditionResult], status: Column) -> Column:
    """Concatenate the reason messages of results with the given status, preserving order."""
    texts = [F.when(result.status == status, result.text) for result in results]
    return F.concat_ws(REASON_SEPARATOR, *texts)


def status_flag(result: ConditionResult, yes: str) -> Column:
    """Return ``Y`` if the status equals ``yes``, null if it is UNKNOWN, and ``N`` otherwise."""
    return F.when(result.status != UNKNOWN, labels.yes_no(result.status == yes))
