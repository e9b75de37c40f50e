"""Bank jobs: validation, ordered settlement, audit log, labels and lookups.

``bank_settlement_run`` is the day's job.  Its first write, the outcome of
every request, is the commit point: everything else (balances, the
transaction log, the audit log) is derived from that table.  Every write
goes to a run-scoped location and is skipped when already present, so a
rerun after a stop reuses the committed outcomes and never applies a
transfer twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.operators import bank as ops
from ledgerline.sources.storage import default_output_dir, join_path, path_exists, run_id as run_name, write_once
from ledgerline.sources.tables import read_table, read_tables, table_path


def validate_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    transfers, accounts = read_tables(spark, source_dir, "transfers", "accounts")
    return ops.validate_transfers(transfers, accounts)


def _run_of(spark: SparkSession, source_dir: str, clock: dt.datetime) -> str:
    """The day, and the batch of requests and accounts that is settled."""
    inputs = [table_path(source_dir, name) for name in ("transfers", "accounts")]
    return f"{clock:%Y%m%d}-{run_name(spark, inputs)}"


def _settle_into(
    spark: SparkSession, source_dir: str, as_of: dt.datetime, out: str, run_id: str
) -> DataFrame:
    """Run (or resume) one settlement; returns the committed outcomes."""
    transfers, accounts = read_tables(spark, source_dir, "transfers", "accounts")
    outcomes_path = join_path(out, "settlement_outcomes", f"run_id={run_id}")
    if not path_exists(spark, outcomes_path):
        write_once(ops.settle_transfers(transfers, accounts), outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    write_once(ops.settled_balances(accounts, outcomes), join_path(out, "accounts", f"run_id={run_id}"))
    log = join_path(out, "transactions")
    target = join_path(log, f"run_id={run_id}")
    if not path_exists(spark, target):  # ids continue after those of earlier runs
        last = spark.read.parquet(log).agg(F.max("txn_id")).first()[0] if path_exists(spark, log) else None
        write_once(ops.transaction_log(outcomes, as_of, (last or 0) + 1), target)
    write_once(
        ops.transfer_audit_log(outcomes, as_of), join_path(out, "audit_log", f"run_id={run_id}")
    )
    return outcomes


def settle_transfers(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Settle every request in order; write balances and logs; return outcomes."""
    transfers = read_table(spark, source_dir, "transfers")
    clock = resolve_as_of(as_of, transfers, "requested_at")
    out = out_dir or default_output_dir(spark, "settle_transfers")
    outcomes = _settle_into(spark, source_dir, clock, out, run_id or _run_of(spark, source_dir, clock))
    return outcomes.select("transfer_id", "outcome")


def transfer_audit_log(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The audit rows the settlement appends, one per request."""
    transfers = read_table(spark, source_dir, "transfers")
    clock = resolve_as_of(as_of, transfers, "requested_at")
    out = out_dir or default_output_dir(spark, "transfer_audit_log")
    rid = run_id or _run_of(spark, source_dir, clock)
    _settle_into(spark, source_dir, clock, out, rid)
    return spark.read.parquet(join_path(out, "audit_log", f"run_id={rid}"))


def bank_settlement_run(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The day's settlement; returns the new balance of every account.

    Resumable: pass the same ``out_dir`` and ``run_id`` to continue a stopped
    run; finished steps are skipped and nothing is applied twice.
    """
    transfers = read_table(spark, source_dir, "transfers")
    clock = resolve_as_of(as_of, transfers, "requested_at")
    out = out_dir or default_output_dir(spark, "bank_settlement_run")
    rid = run_id or _run_of(spark, source_dir, clock)
    _settle_into(spark, source_dir, clock, out, rid)
    return spark.read.parquet(join_path(out, "accounts", f"run_id={rid}"))


def settled_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance of every account once all requests are settled in order; writes no books."""
    transfers, accounts = read_tables(spark, source_dir, "transfers", "accounts")
    return ops.settled_balances(accounts, ops.settle_transfers(transfers, accounts)).select("account_id", "balance")


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every debit and credit of the settlement, with the account's balance after it; writes no books."""
    transfers, accounts = read_tables(spark, source_dir, "transfers", "accounts")
    return ops.account_statements(accounts, ops.settle_transfers(transfers, accounts))


def transfer_amount_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.transfer_amount_labels(read_table(spark, source_dir, "transfers"))


def account_balance_lookup(
    spark: SparkSession, source_dir: str, account_ids: Sequence[int] = (1, 2)
) -> DataFrame:
    return ops.account_balance_lookup(read_table(spark, source_dir, "accounts"), account_ids)


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# the reports above whose result does not depend on request order.  The
# ordered settlement is checked against a one-by-one loop instead.

VALIDATE_TRANSFERS_SQL = """
SELECT t.transfer_id,
  CASE
    WHEN t.from_account IS NULL OR t.to_account IS NULL OR t.amount IS NULL
      THEN 'Rejected: missing argument'
    WHEN (f.account_id IS NOT NULL AND f.status IS NOT NULL AND lower(f.status) <> 'active')
      OR (r.account_id IS NOT NULL AND r.status IS NOT NULL AND lower(r.status) <> 'active')
      THEN 'One or both accounts are not active'
    WHEN f.account_id IS NOT NULL AND f.balance IS NOT NULL AND f.balance < t.amount
      THEN 'Insufficient funds'
    WHEN f.account_id IS NULL OR r.account_id IS NULL THEN 'Unknown account'
    ELSE 'Success' END AS outcome
FROM transfers t
LEFT JOIN accounts f ON f.account_id = t.from_account
LEFT JOIN accounts r ON r.account_id = t.to_account
"""

# The mean is rounded half up in exact integer arithmetic on cents.
TRANSFER_AMOUNT_LABELS_SQL = """
WITH s AS (SELECT CAST(SUM(amount) * 100 AS HUGEINT) AS cents, COUNT(amount) AS n FROM transfers),
m AS (
  SELECT CASE WHEN n > 0 THEN
    CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
    * CAST('0.000001' AS DECIMAL(7,6)) END AS mean
  FROM s)
SELECT t.*,
       CASE WHEN t.amount > m.mean THEN 'High' WHEN t.amount = m.mean THEN 'Normal' ELSE 'Low' END
         AS amount_label
FROM transfers t, m
"""

ACCOUNT_BALANCE_LOOKUP_SQL = """
SELECT account_id, balance, status FROM accounts WHERE account_id IN (1, 2)
"""
