"""Current-state views that merge source extracts with changes from local posting jobs.

Extracts are read-only, so each posting is stored as a delta. A delta applies until an extract shows
that it has synced to the source system: the payment is marked as posted, or the new loan matches
by id or offer. A newer extract that does not include the posting yet leaves the delta in effect,
which prevents double spending.
The `changed_*` tables expose the updated records to the source system.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.domain import OPEN_APPLICATION_STATUSES
from loanloom.functions.dates import time_literal
from loanloom.functions.money import TOTAL, zero_if_null
from loanloom.operators import running
from loanloom.operators.joins import (
    add_exists_flag,
    join_lookup,
    union_by_name,
    anti_join,
)
from loanloom.session import materialize
from loanloom.sources.extracts import Extracts
from loanloom.sources.merging import upsert_by_id
from loanloom.sources.store import TableStore, Write, append

LEDGER_TABLE = "ledger_entries"
NEW_LOANS_TABLE = "new_loans"
NEW_INSTALMENTS_TABLE = "new_instalments"
INSTALMENT_PAYMENTS_TABLE = "instalment_payments"
LOAN_CLOSURES_TABLE = "loan_closures"

CHANGED_WALLETS_TABLE = "changed_wallets"
CHANGED_LOANS_TABLE = "changed_loans"
CHANGED_INSTALMENTS_TABLE = "changed_instalments"
CHANGED_APPLICATIONS_TABLE = "changed_applications"
CHANGED_OFFERS_TABLE = "changed_offers"

# Locally generated ids start above this offset, which the source system's sequences never reach.
GENERATED_ID_OFFSET = 10**15


@dataclass(frozen=True)
class Books:
    """Current view of the records. Matches the extracts when `store` contains no postings."""

    source: Extracts
    store: TableStore

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, store_dir: str | None) -> "Books":
        """Open an extract directory and a table store, using a new store if `store_dir` is None."""
        return cls(Extracts(spark, data_dir), TableStore(spark, store_dir))

    def wallets(self) -> DataFrame:
        """Return wallets with balances that include entries not yet synced to the source."""
        wallets = self.source.read("wallet_account")
        entries = self._open_entries()
        if entries is None:
            return wallets
        with_movements = wallets.join(
            sum_movements_by(entries, "wallet_id"), "id", "left"
        )
        balance = F.coalesce(zero_if_null("balance") + F.col("moved"), "balance")
        return with_movements.withColumn("balance", balance).drop("moved")

    def loans(self) -> DataFrame:
        """Return the current version of each loan, with local repayments and closures applied."""
        loans = union_by_name(self.source.loans(), self._open_loans())
        if (entries := self._open_entries()) is not None:
            repayments = entries.filter("transaction_type = 'loan_repayment'")
            loans = apply_loan_repayments(
                loans.join(sum_movements_by(repayments, "loan_id"), "id", "left")
            )
        if (closures := self.store.find(LOAN_CLOSURES_TABLE)) is not None:
            with_closures = loans.join(
                closures.selectExpr("loan_id AS id", "new_status"), "id", "left"
            )
            status = F.expr("if(status = 'active', nvl(new_status, status), status)")
            loans = with_closures.withColumn("status", status).drop("new_status")
        return loans

    def instalments(self) -> DataFrame:
        """Return all instalments, including those of new loans, with local payments applied."""
        instalments = self.source.read("repayment_schedule")
        if (unsynced_loans := self._open_loans()) is not None:
            loan_ids = unsynced_loans.selectExpr("id AS loan_id")
            new_instalments = self.store.read(NEW_INSTALMENTS_TABLE).join(
                loan_ids, "loan_id", "left_semi"
            )
            instalments = union_by_name(
                instalments, new_instalments.select(instalments.columns)
            )
        if (
            allocations := self._not_posted_at_source(INSTALMENT_PAYMENTS_TABLE)
        ) is None:
            return instalments
        return apply_instalment_payments(instalments, allocations).drop("applied")

    def payments(self) -> DataFrame:
        """Return all payments, marking those booked locally as posted."""
        payments = self.source.read("payment")
        entries = self.store.find(LEDGER_TABLE)
        if entries is None:
            return payments
        payment_entries = entries.filter(
            "transaction_type IN ('loan_repayment', 'transfer')"
        )
        flagged = add_exists_flag(
            payments, "pay_id", payment_entries.select("pay_id"), "is_booked"
        )
        status = F.expr("if(is_booked, 'posted', status)")
        return flagged.withColumn("status", status).drop("is_booked")

    def applications(self) -> DataFrame:
        """Return applications with local decisions applied, unless already closed in the source."""
        extracted = self.source.read("loan_application")
        decisions = self.store.find(CHANGED_APPLICATIONS_TABLE)
        if decisions is None:
            return extracted
        closed = extracted.filter(~F.col("status").isin(*OPEN_APPLICATION_STATUSES))
        overrides = anti_join(decisions, closed, "id")
        return union_by_name(anti_join(extracted, overrides, "id"), overrides)

    def change_loans(self, loans: DataFrame) -> Write:
        """Build an upsert of new or changed loans, widening the balance type to avoid overflow."""
        balance = F.col("outstanding_balance").cast(TOTAL)
        return upsert_by_id(
            self.store,
            CHANGED_LOANS_TABLE,
            loans.withColumn("outstanding_balance", balance),
        )

    def book(
        self, movements: DataFrame, day: date, audit_rows: DataFrame
    ) -> list[Write]:
        """Build the ledger, wallet balance and audit log writes for the given money movements.

        `movements` must contain `wallet_id`, a signed `amount`, `transaction_type`, `loan_id`,
        `pay_id`, `ordered_at` and a unique `reference_number`. Each wallet's running balance is
        ordered by `posting_no` and `line_no`. Entries without a matching wallet have null balances.
        """
        affected_wallets = materialize(
            self.wallets().join(sum_movements_by(movements, "wallet_id"), "id")
        )
        lines = running.measure(
            movements,
            ["wallet_id"],
            ["ordered_at", "pay_id", "reference_number"],
            line_no=running.row_number(),
            net=running.total("amount"),
        )
        entries = join_lookup(
            lines, funds(affected_wallets, "wallet_id"), "wallet_id"
        ).selectExpr(
            "*",
            "funds + net - amount AS balance_before",
            "funds + net AS balance_after",
        )
        balance = (zero_if_null("balance") + F.col("moved")).cast(TOTAL)
        updated_wallets = affected_wallets.withColumns(
            {"balance": balance, "updated_at": advance_updated_at(day)}
        )
        wallet_audit_rows = trail.build_update_entries(
            "wallet_account",
            affected_wallets,
            updated_wallets,
            ["balance"],
            owner="user_id",
        )
        return [
            self.enter(entries, day),
            upsert_by_id(
                self.store, CHANGED_WALLETS_TABLE, updated_wallets.drop("moved")
            ),
            append(trail.AUDIT_LOG_TABLE, union_by_name(audit_rows, wallet_audit_rows)),
        ]

    def enter(self, entries: DataFrame, day: date) -> Write:
        """Build a ledger append for `entries`, using the next commit number as `posting_no`."""
        amount_columns = "amount", "balance_before", "balance_after"
        ledger_rows = entries.selectExpr(
            "wallet_id",
            f"{self.store.commits + 1} AS posting_no",
            *[f"bigint({name}) AS {name}" for name in ("line_no", "loan_id", "pay_id")],
            "transaction_type",
            *[f"cast({name} AS {TOTAL}) AS {name}" for name in amount_columns],
            "reference_number",
        )
        return append(
            LEDGER_TABLE, ledger_rows.withColumn("created_at", time_literal(day))
        )

    def _open_loans(self) -> DataFrame | None:
        if (local_loans := self.store.find(NEW_LOANS_TABLE)) is None:
            return None
        source_loans = self.source.read("loan")
        return anti_join(
            anti_join(local_loans, source_loans, "offer_id"), source_loans, "id"
        ).select(source_loans.columns)

    def _open_entries(self) -> DataFrame | None:
        """Return unsynced entries. Exclude adjustments, which correct the ledger, not balances."""
        if (entries := self._not_posted_at_source(LEDGER_TABLE)) is None:
            return None
        payments = entries.filter("transaction_type IN ('loan_repayment', 'transfer')")
        if (unsynced_loans := self._open_loans()) is None:
            return payments
        disbursements = self.store.read(LEDGER_TABLE).filter(
            "transaction_type = 'loan_disbursement'"
        )
        return union_by_name(
            payments,
            disbursements.join(unsynced_loans.selectExpr("id AS loan_id"), "loan_id"),
        )

    def _not_posted_at_source(self, table: str) -> DataFrame | None:
        if (local_rows := self.store.find(table)) is None:
            return None
        posted = self.source.read("payment").filter("status = 'posted'")
        return anti_join(local_rows.filter("pay_id IS NOT NULL"), posted, "pay_id")


def apply_loan_repayments(loans: DataFrame) -> DataFrame:
    """Update loan balances and statuses where `moved`, the negated repayment total, is not null."""
    balance = zero_if_null("outstanding_balance") + F.col("moved")
    is_paid_off = (F.col("status") == "active") & (balance <= 0)
    return loans.withColumns(
        {
            "status": F.when(is_paid_off, "paid_off").otherwise(F.col("status")),
            "outstanding_balance": F.coalesce(balance, "outstanding_balance"),
        }
    ).drop("moved")


def apply_instalment_payments(
    instalments: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Apply payment `allocations` to instalments, adding each allocated total as `applied`."""
    allocation_totals = allocations.groupBy(F.col("schedule_id").alias("id")).agg(
        F.expr(f"cast(sum(to_interest + to_principal) AS {TOTAL}) AS applied"),
        F.max("paid_at").alias("last_paid_at"),
    )
    paid_amount = zero_if_null("paid_amount") + F.col("applied")
    status = F.when(paid_amount >= F.col("total_amount"), "paid").when(
        paid_amount.isNotNull(), "partial"
    )
    updates = {
        "paid_amount": paid_amount,
        "status": status,
        "paid_at": F.col("last_paid_at"),
    }
    return (
        instalments.join(allocation_totals, "id", "left")
        .withColumns({name: F.coalesce(value, name) for name, value in updates.items()})
        .drop("last_paid_at")
    )


def advance_updated_at(day: date) -> Column:
    """Return the later of `updated_at` and `day`, so the timestamp never decreases."""
    return F.greatest("updated_at", time_literal(day))


def funds(wallets: DataFrame, join_key: str) -> DataFrame:
    """Select each wallet's id as `join_key`, user as `owner_id` and balance as `funds` (0 if null)."""
    return wallets.selectExpr(
        f"id AS {join_key}", "user_id AS owner_id", "nvl(balance, 0) AS funds"
    )


def sum_movements_by(entries: DataFrame, group_key: str) -> DataFrame:
    """Sum entry amounts by `group_key`, returning the key as `id` and the total as `moved`."""
    net_amount = F.sum("amount").cast(TOTAL).alias("moved")
    return entries.groupBy(F.col(group_key).alias("id")).agg(net_amount)
