"""Tables for analysts: the contract fact table and PII-masked copies of the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.masking import MASKS
from leadledger.functions.times import month_start
from leadledger.operators.credit import with_vehicle_totals
from leadledger.operators.frames import union_all
from leadledger.operators.lifecycle import contracts
from leadledger.parallel import run_concurrently
from leadledger.sources.catalog import SPECS
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, open_tables

# PII columns by table, each mapped to its mask type.
PII_COLUMNS = {
    "policyholder": {
        "customer_name": "name",
        "customer_phone_number": "number",
        "customer_sub_phone_number": "number",
    },
    "ad_point_transactions": {
        "customer_name": "name",
        "customer_phone_number": "number",
    },
    "counsel_vehicle": {"license_plate_number": "number", "vin": "number"},
    "comparison_request_vehicle": {
        "owner_name": "name",
        "license_plate_number": "number",
        "vin": "number",
    },
    "comparison_estimate": {"owner_name": "name"},
    "users": {"phone": "number", "email": "email"},
    "manager": {"phone": "number", "email": "email"},
}


def contract_fact_table(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Publish ``contract_facts``: every contract with its deal time, vehicles and premium.

    No member, manager or customer filters are applied. The table is partitioned by
    ``deal_month`` and overwritten on each run.
    """
    tables = open_tables(spark, source)
    deals = contracts(
        tables["counsel_application"], tables["counsel_status_log"]
    ).select(
        "counsel_id",
        "user_id",
        "customer_id",
        "counsel_status",
        "pending_at",
        "deal_at",
        month_start("deal_at").alias("deal_month"),
        "join_insurer_code",
    )
    facts = with_vehicle_totals(deals, tables["counsel_vehicle"]).drop(
        "join_insurer_code"
    )
    return publish_table(facts, out_dir, "contract_facts", partition_by="deal_month")


def mask_personal_data(
    spark: SparkSession,
    source: Source,
    *,
    personal_columns: Mapping[str, Mapping[str, str]] = PII_COLUMNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish masked copies of the tables that contain PII, under ``masked``.

    All rows and non-PII columns are preserved. Returns every masked value, read back from the
    copies. A rerun fully removes earlier copies under ``masked``, which may have exposed more PII.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)

    def publish_masked_table(name: str) -> DataFrame:
        spec = SPECS[name]
        columns = personal_columns[name]
        masks = {
            column: MASKS[mask_type](column) for column, mask_type in columns.items()
        }
        published = publish_table(
            tables[name].withColumns(masks), output_dir, f"masked/{name}"
        )
        masked_values = published.select(F.col(spec.key).alias("row_id"), *columns)
        if spec.insert_only:
            masked_values = masked_values.distinct()
        return masked_values.unpivot(
            "row_id", list(columns), "column_name", "masked"
        ).select(
            F.lit(name).alias("table_name"),
            "row_id",
            "column_name",
            F.col("masked").isNull().alias("is_null"),
            "masked",
        )

    return union_all(
        run_concurrently(spark, publish_masked_table, personal_columns).values()
    )
