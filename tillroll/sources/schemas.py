"""Declared schemas of the twelve source tables.

`id` is unique and non-null in the catalogues, profiles, scans and offer transactions. The jobs assume no
other constraints: any value may be null, any foreign key may be orphaned and any code may be unknown.
"""

from pyspark.sql import DataFrame

# Optional partition column of the scans table, holding the date of `received_at`.
ARRIVAL_DATE_COLUMN = "received_on"

_TIMESTAMP_TYPE = "timestamp_ntz"
_OFFER_SCHEMA = {"id": "bigint", "categorization": "int", "end_date": "date"}


def _unlock_schema(offer_kind: str) -> dict[str, str]:
    return {
        "id": "bigint",
        "customer_id": "bigint",
        f"{offer_kind}_id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        f"{offer_kind}_redeem_date_time": _TIMESTAMP_TYPE,
    }


SCHEMAS = {
    "categories": {"id": "bigint", "category_name": "string"},
    "retailers": {
        "id": "bigint",
        "retailer_name": "string",
        "mall_id": "bigint",
        "retailer_category_id": "string",
    },
    "coupons": _OFFER_SCHEMA,
    "rewards": _OFFER_SCHEMA,
    "customer_users": {
        "id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        "preferred_mall_id": "bigint",
        "user_name": "string",
        "first_name": "string",
        "last_name": "string",
        "last_login": _TIMESTAMP_TYPE,
        "email": "string",
        "gender": "string",
        "dob": "date",
        "signup_source": "string",
        "tier_id": "int",
        "is_active": "int",
    },
    "customer_scans": {
        "id": "bigint",
        "customer_id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        "response": "int",
        "bill_total": "string",
        "retailer_id": "string",
        "mall_id": "bigint",
        "bill_number": "string",
        "received_at": _TIMESTAMP_TYPE,
    },
    "customer_fcm": {
        "customer_id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        "device": "string",
        "reason": "string",
    },
    "coupon_transactions": _unlock_schema("coupon"),
    "reward_transactions": _unlock_schema("reward"),
    "game_plays": {
        "customer_id": "bigint",
        "game": "string",
        "id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        "is_awarded": "int",
    },
    "app_activity": {
        "user_id": "bigint",
        "kind": "string",
        "id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
    },
    "ledger_entries": {
        "customer_id": "bigint",
        "ledger": "string",
        "id": "bigint",
        "created_at": _TIMESTAMP_TYPE,
        "entry_type": "int",
        "debit_type": "int",
        "credit_type": "int",
        "entry_value": "bigint",
        "referred_id": "bigint",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def schema_ddl(table_name: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def enforce_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select only the table's declared columns, in order. Raise `SchemaError` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, expected_type in SCHEMAS[table_name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table_name])
