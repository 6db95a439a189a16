"""Data quality jobs that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.joins import union_by_name
from loanloom.quality import constraints, integrity, validation
from loanloom.sources.extracts import Extracts
from loanloom.sources.schemas import SCHEMAS
from loanloom.sources.store import TableStore


def validation_errors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """List rule violations per user and loan version; store valid and invalid rows separately."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    return validation.validate_and_store(
        store, source.read("app_user"), source.read("loan"), run_id
    )


def validate_loan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loan passes validation and, if not, what must be corrected first."""
    source = Extracts(spark, data_dir)
    return validation.explain_loan_validation(source.loans(), source.users())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current users and loans that fail each null, range and orphan check."""
    source = Extracts(spark, data_dir)
    return constraints.run_health_checks(source.users(), source.loans())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record and column that violates a source schema constraint."""
    source = Extracts(spark, data_dir)
    tables = {table: source.read(table) for table in constraints.CONSTRAINTS}
    return constraints.violations(
        tables | {"app_user": source.users(), "loan": source.loans()}
    )


def unique_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, account numbers and ledger reference numbers duplicated across records."""
    source = Extracts(spark, data_dir)
    return union_by_name(
        constraints.find_duplicate_values(source.users(), "email"),
        constraints.find_duplicate_values(
            source.read("wallet_account"), "account_number"
        ),
        constraints.find_duplicate_values(
            source.read("transaction_ledger"), "reference_number"
        ),
    )


def wallet_currency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets with a missing or unsupported currency, and duplicates per user and currency."""
    source = Extracts(spark, data_dir)
    return constraints.find_currency_violations(
        source.read("wallet_account"), source.read("ref_entry")
    )


def referential_integrity(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count matched, null and orphaned records per foreign key, and store the orphans."""
    source = Extracts(spark, data_dir)
    tables = {
        table: source.records(table) for table in ("app_user", *integrity.FOREIGN_KEYS)
    }
    return integrity.check_foreign_keys(TableStore(spark, store_dir), tables)


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans whose borrower is null or has no matching user, with their outstanding balance."""
    source = Extracts(spark, data_dir)
    return integrity.find_orphaned_loans(source.loans(), source.users())


def wallets_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total wallet count with the number owned by an existing user."""
    source = Extracts(spark, data_dir)
    return integrity.summarize_wallet_ownership(
        source.read("wallet_account"), source.users()
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the distinct records of every source table."""
    source = Extracts(spark, data_dir)
    return integrity.count_table_rows({table: source.raw(table) for table in SCHEMAS})
