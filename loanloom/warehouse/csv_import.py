"""CSV loan import that quarantines rows with unparseable values instead of failing the load.

The files have no header, contain the loan table's columns in schema order, and use the CSV
dialect of `sources.csv_files`. Range and referential integrity checks are left to validation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.documents import json_object
from loanloom.functions.text import parse_strict
from loanloom.operators import rules
from loanloom.operators.joins import union_by_name
from loanloom.quality.error_log import log_errors
from loanloom.session import materialize
from loanloom.sources.csv_files import read_csv_as_text
from loanloom.sources.schemas import SCHEMAS
from loanloom.sources.store import TableStore, replace_run

STAGING_TABLE = "staging_loan_import"
QUARANTINE_TABLE = "quarantined_loan_import"

# Errors in the loan term columns are reported before errors in other columns.
_LOAN_TERM_COLUMNS = ("principal_amount", "interest_rate", "term_months")
# Defaults for empty or unparseable values. These columns never cause a row to be rejected.
_DEFAULTS = {"outstanding_balance": 0}
_MALFORMED_ROW_RULE = rules.Rule(
    "malformed_row",
    "MALFORMED_ROW",
    "malformed_row IS NOT NULL",
    "the row has the wrong fields",
)


def import_loans(store: TableStore, input_dir: str, run_id: int) -> DataFrame:
    """Stage a run's parseable rows, and quarantine and log the rest.

    Returns both staged and quarantined rows, with `error_code`, `error_field` and `error_value`
    describing each row's first violation. Quarantined rows keep their original text in `raw`.
    """
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS["loan"])
    }
    checked_cols = [
        *_LOAN_TERM_COLUMNS,
        *(
            name
            for name in column_types
            if name not in (*_LOAN_TERM_COLUMNS, *_DEFAULTS)
        ),
    ]
    parse_rules = [
        _MALFORMED_ROW_RULE,
        *(
            rules.parseable(name, f"typed.{name}", column_types[name])
            for name in checked_cols
        ),
    ]
    typed_cols = [
        parse_strict(name, dtype, _DEFAULTS.get(name)).alias(name)
        for name, dtype in column_types.items()
    ]
    raw_rows = read_csv_as_text(
        store.spark, input_dir, list(column_types), _MALFORMED_ROW_RULE.field
    )
    parsed = raw_rows.withColumn("typed", F.struct(*typed_cols))
    parsed = materialize(
        parsed.withColumn("faults", rules.build_violations_array(parse_rules))
    )

    rejected = parsed.filter("size(faults) > 0")
    quarantined = rejected.selectExpr(
        "typed.*",
        *[f"faults[0].{attr} AS error_{attr}" for attr in ("code", "field", "value")],
        f"struct({', '.join(raw_rows.columns)}) AS raw",
    )
    errors = rejected.select(
        "typed.id", "typed.updated_at", F.inline("faults")
    ).distinct()
    errors = errors.select(
        F.lit("loan").alias("source_table"),
        F.col("id").alias("record_id"),
        F.col("code").alias("error_code"),
        F.col("message").alias("error_message"),
        json_object(updated_at="updated_at", field="field", value="value").alias(
            "error_data"
        ),
    )
    store.commit(
        replace_run(
            STAGING_TABLE, parsed.filter("size(faults) = 0").select("typed.*"), run_id
        ),
        replace_run(QUARANTINE_TABLE, quarantined, run_id),
        log_errors(errors, "loan_import", run_id),
    )
    return union_by_name(
        store.read(STAGING_TABLE, [run_id]), store.read(QUARANTINE_TABLE, [run_id])
    )
