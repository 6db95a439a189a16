"""Test helpers for building small source tables and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.sources.extracts import lowercase_codes
from loanloom.sources.schemas import SCHEMAS

# Default values for columns that a test does not specify. All values are synthetic.
DEFAULTS = {
    "app_user": {
        "email": "someone@example.test",
        "password_hash": "made-up-hash",
        "role": "borrower",
        "credit_score": 700,
        "is_active": True,
    },
    "wallet_account": {
        "user_id": 1,
        "balance": 0,
        "hold_balance": 0,
        "currency": "USD",
    },
    "loan_application": {
        "applicant_id": 1,
        "amount": 500,
        "currency_code": "USD",
        "term_months": 12,
        "risk_band": "A",
        "status": "pending",
    },
    "loan_offer": {
        "app_id": 1,
        "lender_id": 2,
        "principal_amount": 600,
        "currency_code": "USD",
        "interest_rate_apr": 12,
        "repayment_type": "AMORTIZING",
        "term_months": 3,
        "status": "pending",
    },
    "loan": {
        "borrower_id": 1,
        "principal_amount": 1000,
        "interest_rate": 12,
        "term_months": 12,
        "outstanding_balance": 1000,
        "status": "active",
    },
    "repayment_schedule": {
        "loan_id": 1,
        "installment_number": 1,
        "due_date": "2025-02-01",
        "principal_amount": 100,
        "interest_amount": 10,
        "total_amount": 110,
        "status": "pending",
    },
    "payment": {
        "from_account_id": 1,
        "to_account_id": 2,
        "amount": 10,
        "currency_code": "USD",
        "status": "posted",
    },
    "transaction_ledger": {"wallet_id": 1, "transaction_type": "deposit", "amount": 10},
    "audit_log": {"user_id": 1, "action": "login"},
    "ops_event": {"kind": "cache", "ts": "2026-02-14 12:00:00"},
    "ref_entry": {"name": "Some entry", "is_active": True},
    "market_rate": {"series": "fx", "qualifier": "USD", "rate_date": "2025-01-01"},
    "gateway_entry": {"wallet_id": 1, "transaction_type": "deposit", "amount": 10},
    "fraud_case": {"wallet_id": 1, "status": "confirmed", "opened_at": "2025-01-01"},
}
DEFAULT_TIMESTAMPS = {"created_at": "2025-01-01", "updated_at": "2025-01-01"}


def _convert(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(data_type):
        return datetime.fromisoformat(str(value)).date()
    if pa.types.is_struct(data_type):
        return {
            field.name: _convert(value.get(field.name), field.type)
            for field in data_type
        }
    return value


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, parsing date and time strings and filling in defaults."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    records = [
        _convert(DEFAULT_TIMESTAMPS | DEFAULTS[table] | row, pa.struct(schema))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a source DataFrame in the form that jobs read from the extracts."""
    return lowercase_codes(
        spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])
    )


def write_extracts(data_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet extract for every source table, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def _sort_key(row: tuple) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def texts(df: DataFrame, *columns: str) -> list[str]:
    """Like `collect_tuples`, but format each row as a space-separated string with "-" for null."""
    rows = collect_tuples(df, *columns)
    return [
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    ]


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_tuples(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` matches DuckDB on the query's columns, in any row order; return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert [name for name in result.columns if name in columns] == columns
    actual = collect_tuples(result.select(columns))
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n Spark: {actual_row}\nDuckDB: {expected_row}"
    assert len(actual) == len(
        expected
    ), f"Spark gave {len(actual)} rows, DuckDB {len(expected)}"
    return len(actual)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
