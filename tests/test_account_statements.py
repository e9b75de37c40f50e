"""Statements equal writing down both sides of every transfer, one by one."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.operators import bank
from ledgerline.plans.bank import account_statements
from ledgerline.sources.tables import ACCOUNTS, TRANSFERS
from tests.test_settlement import _table, random_case, serial_settlement


def serial_statements(accounts, transfers):
    balance = {a[0]: a[2] for a in accounts}
    outcomes, _ = serial_settlement(accounts, transfers)
    out = set()
    for tid, src, dst, amount, *_ in sorted(transfers, key=lambda t: t[0]):
        if outcomes[tid] == "Success":
            for entry, account, change in (("debit", src, -amount), ("credit", dst, amount)):
                if balance[account] is not None:
                    balance[account] += change
                out.add((tid, entry, account, amount, balance[account]))
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return set(rows)


@pytest.mark.parametrize("seed", [31, 32])
def test_random_requests(spark, seed):
    """With null balances, self-transfers, negative amounts and busy accounts."""
    accounts, transfers = random_case(seed)
    a, t = spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(transfers, TRANSFERS)
    assert found(bank.account_statements(a, bank.settle_transfers(t, a))) == serial_statements(accounts, transfers)


def test_stored_tables(spark, medium_dir):
    accounts, transfers = (_table(f"{medium_dir}/{n}.parquet", s) for n, s in (("accounts", ACCOUNTS), ("transfers", TRANSFERS)))
    statements = account_statements(spark, medium_dir)
    assert statements.schema["balance_after"].dataType.simpleString() == "decimal(38,2)"
    assert found(statements) == serial_statements(accounts, transfers)


def test_balance_beyond_the_stored_type(spark):
    """A receiver's balance may outgrow what an account row can hold."""
    most = Decimal("9999999999999.99")
    accounts = [(1, "a", most, None, None), (2, "b", most, None, None), (3, "c", None, None, None)]
    transfers = [(1, 1, 2, most, None, "x"), (2, 3, 2, most, None, "x")]
    a, t = spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(transfers, TRANSFERS)
    got = found(bank.account_statements(a, bank.settle_transfers(t, a)))
    assert got == {
        (1, "debit", 1, most, Decimal(0)), (1, "credit", 2, most, 2 * most),
        (2, "debit", 3, most, None), (2, "credit", 2, most, 3 * most),
    }
