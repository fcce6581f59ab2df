"""Explicit schemas of the banking input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
changed upstream type is caught before any work starts.  Money is
``DECIMAL(18,2)``; wall-clock times without a zone are ``TIMESTAMP_NTZ``; the
broker time of stream records is an instant (``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "persons": _schema(
        ("person_id", LongType()),
        ("document_id", StringType()),
        ("document_type", StringType()),
        ("birth_date", DateType()),
        ("gender", StringType()),
        ("marital_status", StringType()),
        ("city", StringType()),
        ("segment", StringType()),
        ("monthly_income", MONEY),
        ("updated_at", TimestampNTZType()),
    ),
    "declared_assets": _schema(
        ("asset_id", LongType()),
        ("person_id", LongType()),
        ("asset_type", StringType()),
        ("asset_value", MONEY),
        ("declared_on", DateType()),
    ),
    "loan_balances": _schema(
        ("account_id", LongType()),
        ("person_id", LongType()),
        ("document_id", StringType()),
        ("product", StringType()),
        ("currency", StringType()),
        ("balance_date", DateType()),
        ("opened_on", DateType()),
        ("principal_balance", MONEY),
        ("days_past_due", IntegerType()),
        ("loaded_at", TimestampNTZType()),
    ),
    "installments": _schema(
        ("account_id", LongType()),
        ("installment_no", IntegerType()),
        ("plan_version", IntegerType()),
        ("due_date", DateType()),
        ("amount_due", MONEY),
        ("days_late", IntegerType()),
    ),
    "repayments": _schema(
        ("payment_id", LongType()),
        ("account_id", LongType()),
        ("paid_on", DateType()),
        ("amount_paid", MONEY),
        ("channel", StringType()),
    ),
    "category_moves": _schema(
        ("account_id", LongType()),
        ("change_date", DateType()),
        ("old_category", StringType()),
        ("new_category", StringType()),
        ("reason", StringType()),
    ),
    "bureau_reports": _schema(
        ("report_id", LongType()),
        ("document_id", StringType()),
        ("person_id", LongType()),
        ("report_date", DateType()),
        ("institution_code", StringType()),
        ("debt_balance", MONEY),
        ("overdue_balance", MONEY),
        ("risk_score", IntegerType()),
        ("rating", StringType()),
    ),
    "deposit_movements": _schema(
        ("movement_id", LongType()),
        ("person_id", LongType()),
        ("product", StringType()),
        ("event_date", DateType()),
        ("amount", MONEY),
        ("currency", StringType()),
        ("channel", StringType()),
        ("booked_at", TimestampNTZType()),
    ),
    "survey_responses": _schema(
        ("response_id", LongType()),
        ("comment", StringType()),
        ("response_ts", TimestampNTZType()),
        ("note", IntegerType()),
        ("channel", StringType()),
        ("loaded_at", TimestampNTZType()),
    ),
    "comment_model_files": _schema(
        ("file_id", LongType()),
        ("model_version", StringType()),
        ("released_on", DateType()),
        ("path", StringType()),
        ("content", BinaryType()),
    ),
    "source_entries": _schema(
        ("id", LongType()),
        ("date_ini", DateType()),
        ("date_end", DateType()),
        ("concept", StringType()),
    ),
    "order_batches": _schema(
        ("batch_id", LongType()),
        ("run_date", DateType()),
        ("payload", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "atm_messages": _schema(
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", StringType()),
        ("partition", IntegerType()),
        ("offset", LongType()),
        ("timestamp", TimestampType()),
    ),
}

#: The eight inputs of the monthly credit scoring.
CREDIT_INPUTS: tuple[str, ...] = (
    "persons",
    "declared_assets",
    "loan_balances",
    "deposit_movements",
    "bureau_reports",
    "installments",
    "repayments",
    "category_moves",
)

#: Columns a credit input must carry for its features: key and date columns.
CREDIT_REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "persons": ("person_id",),
    "declared_assets": ("person_id",),
    "loan_balances": ("account_id", "person_id", "balance_date"),
    "deposit_movements": ("person_id", "event_date"),
    "bureau_reports": ("document_id", "report_date"),
    "installments": ("account_id", "due_date"),
    "repayments": ("account_id", "paid_on"),
    "category_moves": ("account_id", "change_date"),
}
