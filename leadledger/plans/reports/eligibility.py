"""The main report: one row per contract vehicle, evaluated against four eligibility conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.codes import FAIL, PASS, UNKNOWN
from leadledger.config import (
    ALL_TIME,
    COMPLETED_MAPPINGS,
    CONFIRMED_MAPPINGS,
    CURRENT,
    NO_FILTERS,
    Filters,
    Mappings,
    Period,
    Policy,
)
from leadledger.functions.basics import total
from leadledger.functions.conditions import status_flag
from leadledger.functions.times import month_start
from leadledger.operators.eligibility import (
    CONDITIONS,
    finding,
    evaluate_eligibility,
    matches_filters,
    get_vehicles_to_evaluate,
)
from leadledger.plans.reports.layout import select_report_columns
from leadledger.sources.tables import Source, open_tables

# Report columns mapped to their business-facing headers.
REPORT_COLUMNS = {
    "deal_date": "체결일자",
    "customer_name": "고객명",
    "plate": "차량번호",
    "premium": "보험료",
    "new_insurer": "새가입보험사",
    "old_insurer": "기존보험사",
    "member_name": "유치회원명",
    "member_type": "유치회원유형",
    "verdict": "자동 조건 판정",
    "reasons": "조건 판정 사유",
    "counsel_manager": "상담(체결)매니저",
    "active_member": "활동회원",
    "prev_60d_count": "직전60일체결수",
    "commercial": "영업용",
    "same_insurer": "동일보험사",
    "self_family": "본인가족계약여부",
    "counsel_id": "상담번호",
    "counsel_vehicle_id": "상담차량ID",
}


def contract_eligibility_report(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    filters: Filters = NO_FILTERS,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
    facts: str | None = None,
) -> DataFrame:
    """Return the verdict and reasons for each contract vehicle with a deal date in the period.

    A vehicle passes if its member was active and is of an eligible type, it is not in
    commercial use, and it changed insurer. It fails if any condition fails; otherwise it needs
    review if any condition is unknown. The period and filters select rows without affecting
    their values. Rows are sorted by deal time, descending.

    If ``facts`` gives the directory of the published contract facts, the required monthly
    partitions are read from there and the status history is not scanned.
    """
    vehicles = get_vehicles_to_evaluate(
        open_tables(spark, source), period, policy, facts
    )
    filtered = evaluate_eligibility(vehicles, mappings).filter(matches_filters(filters))
    return select_report_columns(
        filtered.orderBy(F.desc("deal_at"), "counsel_id", "counsel_vehicle_id"),
        REPORT_COLUMNS,
        active_member=status_flag(finding("activity"), yes=PASS),
        commercial=status_flag(finding("usage"), yes=FAIL),
        same_insurer=status_flag(finding("insurer"), yes=FAIL),
    )


def contract_eligibility_search(
    spark: SparkSession,
    source: Source,
    *,
    searches: Mapping[str, Filters],
    period: Period = ALL_TIME,
    mappings: Mappings = COMPLETED_MAPPINGS,
) -> DataFrame:
    """Run several eligibility searches in one pass, returning one row per search and match."""
    evaluated = evaluate_eligibility(
        get_vehicles_to_evaluate(open_tables(spark, source), period), mappings
    )
    search_names = F.array(
        *(F.when(matches_filters(filters), name) for name, filters in searches.items())
    )
    matches = evaluated.withColumn(
        "search_name", F.explode(search_names.cast("array<string>"))
    )
    columns = ["counsel_vehicle_id", "counsel_id", "deal_date", "verdict", "reasons"]
    return select_report_columns(
        matches.dropna(subset="search_name"),
        ["search_name", *columns, "prev_60d_count"],
    )


def eligibility_conditions(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    mappings: Mappings = COMPLETED_MAPPINGS,
) -> DataFrame:
    """Return the status and message of each of the four conditions for every reported vehicle."""
    evaluated = evaluate_eligibility(
        get_vehicles_to_evaluate(open_tables(spark, source), period), mappings
    )
    condition_structs = [
        F.struct(
            F.lit(condition_no).alias("condition_no"),
            status.alias("status"),
            text.alias("text"),
        )
        for condition_no, (status, text) in enumerate(map(finding, CONDITIONS), start=1)
    ]
    exploded = evaluated.select(
        "counsel_vehicle_id", "counsel_id", F.inline(F.array(*condition_structs))
    )
    return exploded.select(
        "counsel_vehicle_id", "condition_no", "counsel_id", "status", "text"
    )


def eligibility_mapping_impact(
    spark: SparkSession,
    source: Source,
    *,
    shipped: Mappings = CONFIRMED_MAPPINGS,
    mappings: Mappings = COMPLETED_MAPPINGS,
) -> DataFrame:
    """Evaluate every vehicle under two sets of code mappings and flag changed verdicts.

    ``shipped`` is the set in production and ``mappings`` is the proposed set.
    """
    baseline = evaluate_eligibility(
        get_vehicles_to_evaluate(open_tables(spark, source)), shipped
    ).withColumnsRenamed({"verdict": "shipped_verdict", "reasons": "shipped_reasons"})
    return evaluate_eligibility(baseline, mappings).select(
        "counsel_vehicle_id",
        "shipped_verdict",
        "shipped_reasons",
        "verdict",
        (F.col("verdict") != F.col("shipped_verdict")).alias("changed"),
    )


def eligibility_verdict_summary(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    mappings: Mappings = COMPLETED_MAPPINGS,
) -> DataFrame:
    """Count vehicles per verdict and per failed condition, grouped by month and member type.

    A vehicle that fails several conditions counts under each of them.
    """
    evaluated = evaluate_eligibility(
        get_vehicles_to_evaluate(open_tables(spark, source), period), mappings
    )
    verdict = F.col("verdict_status")
    failure_aliases = {
        "activity": "inactive_count",
        "member_type": "ineligible_type_count",
        "usage": "commercial_count",
        "insurer": "same_insurer_count",
    }
    return evaluated.groupBy(
        month_start("deal_at").alias("deal_month"), "member_type"
    ).agg(
        F.count("*").alias("vehicle_count"),
        F.count_if(verdict == PASS).alias("pass_count"),
        F.count_if(verdict == FAIL).alias("fail_count"),
        F.count_if(verdict == UNKNOWN).alias("review_count"),
        *(
            F.count_if(finding(name).status == FAIL).alias(failure_aliases[name])
            for name in CONDITIONS
        ),
        total("premium", verdict == PASS).alias("pass_premium"),
    )


def eligibility_review_backlog(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    mappings: Mappings = COMPLETED_MAPPINGS,
) -> DataFrame:
    """Aggregate the review backlog by reason (missing data or unmapped code), most frequent first.

    ``sole_reason_count`` counts vehicles that would get a verdict if only that reason were fixed.
    """
    evaluated = evaluate_eligibility(
        get_vehicles_to_evaluate(open_tables(spark, source), period), mappings
    )
    review_reasons = [
        F.when(status == UNKNOWN, text) for status, text in map(finding, CONDITIONS)
    ]
    return (
        evaluated.filter(F.col("verdict_status") == UNKNOWN)
        .select(
            "premium",
            "deal_at",
            F.array_compact(F.array(*review_reasons)).alias("gaps"),
        )
        .withColumn("reason", F.explode("gaps"))
        .groupBy("reason")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count_if(F.size("gaps") == 1).alias("sole_reason_count"),
            total("premium").alias("premium"),
            F.min("deal_at").alias("waiting_since"),
        )
        .orderBy(F.desc("vehicle_count"), "reason")
    )
