"""Validation rules for user and loan rows entering the warehouse.

The same rules are applied in two ways. Loads tag each row with the error code of the first check it
fails (`Entity.gates`); error reports list every rule that each row violates (`Entity.rules`).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import LOAN_STATUS_CODES, ROLES
from loanloom.functions.documents import json_object
from loanloom.operators import rules
from loanloom.operators.joins import add_exists_flag, union_by_name
from loanloom.operators.rules import Rule
from loanloom.quality.error_log import log_errors
from loanloom.session import materialize
from loanloom.sources.store import TableStore, Write, replace_partitions, replace_run

ERROR_COUNTS = "error_counts"

_RUN_VALIDITY_PARTITION_EXPR = (
    "concat(run_id, if(error_code IS NULL, '-valid', '-rejected'))"
)

EMAIL_RULE = rules.not_blank("email")
ROLE_RULE = rules.one_of("role", ROLES)
SCORE_RULE = rules.in_range("credit_score", 300, 850)
BORROWER = rules.refers_to("borrower_id", "app_user", known_flag="borrower_known")
PRINCIPAL_RULE = rules.positive("principal_amount")
RATE_RULE = rules.in_range("interest_rate", 0, 100)
TERM_RULE = rules.positive("term_months")
STATUS_RULE = rules.one_of("status", LOAN_STATUS_CODES)
_LOAN_VALUE_RULES = (BORROWER, PRINCIPAL_RULE, RATE_RULE, TERM_RULE, STATUS_RULE)


class Entity(NamedTuple):
    """A record type with its source table and validation rules."""

    name: str
    table: str
    rules: tuple[Rule, ...]
    gates: tuple[Rule, ...]


USER = Entity(
    "User",
    "app_user",
    rules=(EMAIL_RULE, rules.required("role"), ROLE_RULE, SCORE_RULE),
    gates=(
        EMAIL_RULE.coded("NULL_EMAIL"),
        ROLE_RULE.or_missing("INVALID_ROLE"),
        SCORE_RULE.coded("INVALID_CREDIT_SCORE"),
    ),
)
LOAN = Entity(
    "Loan",
    "loan",
    rules=(
        *[rules.required(rule.field) for rule in _LOAN_VALUE_RULES],
        *_LOAN_VALUE_RULES,
    ),
    gates=(
        rules.required("id").coded("NULL_LOAN_ID"),
        rules.required("borrower_id").coded("NULL_BORROWER"),
        BORROWER.coded("INVALID_BORROWER_FK"),
        PRINCIPAL_RULE.or_missing("INVALID_PRINCIPAL"),
        RATE_RULE.or_missing("INVALID_RATE"),
        TERM_RULE.or_missing("INVALID_TERM"),
        STATUS_RULE.or_missing("INVALID_STATUS"),
    ),
)


def check_users(users: DataFrame) -> DataFrame:
    """Add `error_code` with each user's first failed check, or null if the row is valid."""
    return users.withColumn("error_code", rules.first_error_code(USER.gates))


def check_loans(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Add `borrower_known` and `error_code`; a borrower may match any user, valid or not."""
    flagged = add_exists_flag(
        loans, "borrower_id", users.select("id"), "borrower_known"
    )
    return flagged.withColumn("error_code", rules.first_error_code(LOAN.gates))


def filter_valid_rows(checked_rows: DataFrame) -> DataFrame:
    """Return the valid rows and drop the columns added by validation."""
    return checked_rows.filter("error_code IS NULL").drop(
        "error_code", "borrower_known"
    )


def failed(checked_rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `error_code`."""
    return checked_rows.filter("error_code IS NOT NULL")


def filter_valid_users(users: DataFrame) -> DataFrame:
    """Return the user rows that pass validation."""
    return filter_valid_rows(check_users(users))


def filter_valid_loans(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Return the loan rows that pass validation."""
    return filter_valid_rows(check_loans(loans, users))


def get_validation_results(checked_rows: DataFrame, entity: Entity) -> DataFrame:
    """Return each row's validation result, with the checked values as JSON in `error_data`."""
    return checked_rows.select(
        F.lit(entity.name).alias("entity"),
        F.lit(entity.table).alias("source_table"),
        F.col("id").alias("record_id"),
        F.isnull("error_code").alias("is_valid"),
        "error_code",
        F.concat(F.lit(f"{entity.name} validation failed: "), "error_code").alias(
            "error_message"
        ),
        json_object(**{rule.field: rule.field for rule in entity.gates}).alias(
            "error_data"
        ),
    )


def get_rejected_rows(checked_rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the invalid rows, formatted for the error log."""
    return get_validation_results(failed(checked_rows), entity)


def explain_loan_validation(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Return each loan's validation result, with an error message describing the expected value."""
    messages = [
        F.lit(text) for rule in LOAN.gates for text in (rule.code, rule.message)
    ]
    return check_loans(loans, users).select(
        F.col("id").alias("loan_id"),
        F.isnull("error_code").alias("is_valid"),
        "error_code",
        F.create_map(*messages)[F.col("error_code")].alias("error_message"),
    )


def list_validation_errors(checked_rows: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record version and violated rule, plus one per duplicated version."""
    violations = rules.explode_violations(
        failed(checked_rows), entity.rules, "id", "updated_at"
    ).distinct()
    duplicate_counts = (
        checked_rows.groupBy("id", "updated_at").count().filter("count > 1")
    )
    duplicates = duplicate_counts.selectExpr(
        "id",
        "updated_at",
        "'id' AS field",
        "'DUPLICATE' AS code",
        "concat('this version arrived ', count, ' times') AS message",
        "cast(id AS string) AS value",
        "count - 1 AS extra_copies",
    )
    return union_by_name(violations, duplicates).selectExpr(
        f"'{entity.table}' AS source_table",
        "id AS record_id",
        "updated_at",
        "field",
        "code AS error_type",
        "coalesce(extra_copies, 1) AS occurrences",
        "message",
        "value",
    )


def validate_and_store(
    store: TableStore, user_versions: DataFrame, loan_versions: DataFrame, run_id: int
) -> DataFrame:
    """Store a run's valid rows, rejected rows, errors and error counts; return the errors."""
    users = user_versions.drop("password_hash")
    checked_by_entity = {
        USER: check_users(users),
        LOAN: check_loans(loan_versions, users),
    }
    staged_writes = store.write_ahead(
        *[
            _build_checked_rows_write(*item, run_id)
            for item in checked_by_entity.items()
        ]
    )
    entity_errors = [
        list_validation_errors(write.rows, entity)
        for entity, write in zip(checked_by_entity, staged_writes)
    ]
    errors = materialize(union_by_name(*entity_errors))
    counts = errors.groupBy("source_table", "error_type").agg(
        F.sum("occurrences").alias("occurrences")
    )
    store.commit(
        *staged_writes,
        replace_run(ERROR_COUNTS, counts, run_id),
        _build_error_log_write(errors, run_id),
    )
    return errors.drop("value")


def read_checked_rows(
    store: TableStore, entity: Entity, run_id: int, is_valid: bool
) -> DataFrame:
    """Read the valid or rejected partition that `validate_and_store` wrote for a run."""
    partition = f"{run_id}-{'valid' if is_valid else 'rejected'}"
    return store.read(f"checked_{entity.table}", [partition])


def _build_checked_rows_write(
    entity: Entity, checked_rows: DataFrame, run_id: int
) -> Write:
    rows = checked_rows.selectExpr(f"{run_id:d} AS run_id", "*")
    partitions = f"{run_id}-valid", f"{run_id}-rejected"
    return replace_partitions(
        f"checked_{entity.table}", rows, _RUN_VALIDITY_PARTITION_EXPR, partitions
    )


def _build_error_log_write(errors: DataFrame, run_id: int) -> Write:
    log_entries = errors.withColumns(
        {
            "error_code": F.col("error_type"),
            "error_message": F.col("message"),
            "error_data": json_object(
                updated_at="updated_at", field="field", value="value"
            ),
        }
    )
    severity = F.expr("if(error_type = 'DUPLICATE', 'WARNING', 'ERROR')")
    return log_errors(log_entries, "row_rules", run_id, severity)
