"""Merge the review centre's final decisions with the automatic verdicts.

Decisions are stored in a separate table so that a report refresh cannot overwrite them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.codes import FAIL, PASS, UNKNOWN, VERDICT_LABELS
from leadledger.config import COMPLETED_MAPPINGS, CURRENT, Mappings, Policy
from leadledger.functions.basics import case_when, lookup, total
from leadledger.operators.eligibility import (
    evaluate_eligibility,
    get_vehicles_to_evaluate,
)
from leadledger.operators.frames import latest_per_key
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.store import StoredTable
from leadledger.sources.tables import Source, open_tables

APPROVED, REJECTED = "APPROVED", "REJECTED"
# Maps each reviewer decision to its verdict label.
DECIDED_VERDICTS = {APPROVED: VERDICT_LABELS[PASS], REJECTED: VERDICT_LABELS[FAIL]}
# Rows can arrive late, so order by decision time and use the id only as a tiebreaker.
PRECEDENCE = ("decided_at", "decision_id")


def final_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest approval or rejection per vehicle, ignoring other decision values."""
    valid_decisions = decisions.filter(
        F.col("decision").isin(*DECIDED_VERDICTS)
    ).select(
        "counsel_vehicle_id",
        "decision_id",
        "decision",
        "verdict_seen",
        "reviewer_id",
        "decided_at",
    )
    return latest_per_key(valid_decisions, ["counsel_vehicle_id"], PRECEDENCE)


def with_decisions(report: DataFrame, decisions: DataFrame) -> DataFrame:
    """Full outer join the eligibility report with the final decisions, one row per vehicle.

    ``final_verdict`` is the reviewer's verdict, falling back to the automatic one.
    ``decision_state`` is ``undecided``, ``confirmed``, ``overridden``, or one of two states that
    need another review: ``outdated`` if the reviewer did not record the current verdict, and
    ``unlisted`` if the vehicle is no longer in the report.
    """
    verdict = F.col("verdict")
    reviewer_verdict = lookup("decision", DECIDED_VERDICTS)
    state = case_when(
        [
            (reviewer_verdict.isNull(), "undecided"),
            (verdict.isNull(), "unlisted"),
            (reviewer_verdict == verdict, "confirmed"),
            (verdict == F.col("verdict_seen"), "overridden"),
        ],
        "outdated",
    )
    return (
        report.select("counsel_vehicle_id", "counsel_id", "verdict", "reasons")
        .join(decisions, "counsel_vehicle_id", "full")
        .withColumns(
            {
                "final_verdict": F.coalesce(reviewer_verdict, verdict),
                "decision_state": state,
            }
        )
    )


def open_decision_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table that stores all final decisions."""
    return StoredTable(spark, f"{output_dir}/final_decisions")


def publish_final_verdicts(report: DataFrame, output_dir: str) -> DataFrame:
    """Join an eligibility report with the stored decisions and publish it as ``final_verdicts``."""
    decisions = open_decision_table(report.sparkSession, output_dir).read()
    return publish_table(
        with_decisions(report, decisions), output_dir, "final_verdicts"
    )


def reviewer_decision_merge(
    spark: SparkSession,
    source: Source,
    *,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the source's final decisions and publish each vehicle's verdict with its decision.

    Duplicate decisions and late-arriving decisions that are already superseded have no effect.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)
    target = open_decision_table(spark, output_dir)
    incoming = final_decisions(tables["review_decision"])
    if target.exists():
        new_decisions = incoming.join(
            target.read(), ["counsel_vehicle_id", "decision_id"], "left_anti"
        )
        target.upsert(new_decisions, ["counsel_vehicle_id"], PRECEDENCE)
    else:
        target.replace(incoming)
    return publish_final_verdicts(
        evaluate_eligibility(get_vehicles_to_evaluate(tables, policy=policy), mappings),
        output_dir,
    )


def review_override_rates(
    spark: SparkSession,
    source: Source,
    *,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
) -> DataFrame:
    """Aggregate decisions by verdict and reasons to identify rules that reviewers override.

    A final decision counts only if its reviewer saw the current verdict; otherwise it is outdated.
    """
    tables = open_tables(spark, source)
    evaluated = evaluate_eligibility(
        get_vehicles_to_evaluate(tables, policy=policy), mappings
    )
    verdict = F.col("verdict")
    reviewer_verdict = lookup("decision", DECIDED_VERDICTS)
    is_current = F.col("verdict_seen") == verdict
    is_overturned = (
        is_current
        & (reviewer_verdict != verdict)
        & (verdict != VERDICT_LABELS[UNKNOWN])
    )
    return (
        evaluated.join(
            final_decisions(tables["review_decision"]), "counsel_vehicle_id", "left"
        )
        .groupBy("verdict", "reasons")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count_if(is_current).alias("decided_count"),
            (F.count("decision") - F.count_if(is_current)).alias("outdated_count"),
            F.count_if(is_current & (F.col("decision") == APPROVED)).alias(
                "approved_count"
            ),
            F.count_if(is_overturned).alias("overturned_count"),
            total("premium", is_overturned).alias("overturned_premium"),
        )
        .withColumn("approval_rate", F.try_divide("approved_count", "decided_count"))
    )
