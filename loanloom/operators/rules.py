"""Declarative row-level validation rules, evaluated together in a single projection."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class Rule:
    """A rule that is violated when the SQL predicate `broken_if` is true. A null result passes."""

    field: str
    code: str
    broken_if: str
    message: str

    def coded(self, code: str) -> "Rule":
        """Return a copy of this rule with a different error code."""
        return Rule(self.field, code, self.broken_if, self.message)

    def or_missing(self, code: str) -> "Rule":
        """Return a copy of this rule that also rejects nulls and uses the given error code."""
        return Rule(
            self.field,
            code,
            f"{self.field} IS NULL OR ({self.broken_if})",
            self.message,
        )


def required(field: str) -> Rule:
    """Require a non-null value."""
    return Rule(field, "NULL_VALUE", f"{field} IS NULL", f"{field} is required")


def not_blank(field: str) -> Rule:
    """Require a string that is not null, empty or only spaces."""
    return Rule(
        field, "NULL_VALUE", f"coalesce(trim({field}), '') = ''", f"{field} is required"
    )


def one_of(field: str, allowed: Sequence[str]) -> Rule:
    """Require one of the `allowed` values."""
    literals = ", ".join(repr(value) for value in allowed)
    message = f"{field} must be one of {', '.join(allowed)}"
    return Rule(field, "INVALID_ENUM", f"{field} NOT IN ({literals})", message)


def in_range(field: str, low: int, high: int) -> Rule:
    """Require a value between `low` and `high` inclusive."""
    message = f"{field} must be from {low} to {high}"
    return Rule(field, "OUT_OF_RANGE", f"{field} < {low} OR {field} > {high}", message)


def at_least(field: str, low: int) -> Rule:
    """Require a value greater than or equal to `low`."""
    return Rule(
        field, "OUT_OF_RANGE", f"{field} < {low}", f"{field} must be at least {low}"
    )


def positive(field: str) -> Rule:
    """Require a value greater than zero."""
    return Rule(field, "OUT_OF_RANGE", f"{field} <= 0", f"{field} must be above 0")


def max_length(field: str, max_chars: int) -> Rule:
    """Require a string of at most `max_chars` characters."""
    message = f"{field} must have at most {max_chars} characters"
    return Rule(field, "TOO_LONG", f"length({field}) > {max_chars}", message)


def refers_to(field: str, table: str, known_flag: str) -> Rule:
    """Require a valid foreign key to `table`, as indicated by the boolean column `known_flag`."""
    message = f"{field} names no row of {table}"
    return Rule(
        field, "INVALID_FK", f"{field} IS NOT NULL AND NOT {known_flag}", message
    )


def parseable(field: str, parsed_col: str, data_type: DataType) -> Rule:
    """Require a string that is empty or was parsed as `data_type` into `parsed_col`."""
    message = f"{field} must be of type {data_type.simpleString()}"
    return Rule(
        field, "INVALID_TYPE", f"{field} != '' AND {parsed_col} IS NULL", message
    )


def first_error_code(rules: Iterable[Rule]) -> Column:
    """Return the error code of the first violated rule, or null if all rules pass."""
    return F.coalesce(*[F.when(F.expr(rule.broken_if), rule.code) for rule in rules])


def explode_violations(
    df: DataFrame, rules: Sequence[Rule], *keep_cols: str | Column
) -> DataFrame:
    """Return one row per rule violation, with `keep_cols` and the violation details."""
    invalid_df = df.filter(" OR ".join(f"({rule.broken_if})" for rule in rules))
    return invalid_df.select(*keep_cols, F.inline(build_violations_array(rules)))


def build_violations_array(rules: Sequence[Rule]) -> Column:
    """Build an array of violation structs (`field`, `code`, `message`, `value`) in rule order."""
    violations = [
        F.when(
            F.expr(rule.broken_if),
            F.struct(
                F.lit(rule.field).alias("field"),
                F.lit(rule.code).alias("code"),
                F.lit(rule.message).alias("message"),
                F.col(rule.field).cast("string").alias("value"),
            ),
        )
        for rule in rules
    ]
    return F.array_compact(F.array(*violations))
