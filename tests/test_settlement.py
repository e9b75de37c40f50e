"""Ordered settlement equals handling the transfer requests one by one.

The reference is a plain loop over the requests in id order that applies the
documented checks and moves money on success.  Inputs are made up for the
test: random accounts and requests with the awkward cases mixed in (null
fields, unknown, inactive and self accounts, zero and negative amounts, null
balances), plus the real tables.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerline.operators import bank as ops
from ledgerline.plans import bank as plans
from ledgerline.sources.tables import ACCOUNTS, TRANSFERS


def serial_settlement(accounts: list[tuple], transfers: list[tuple]):
    """(outcomes by transfer_id, final balances by account_id) of a one-by-one run."""
    state = {a[0]: [a[2], a[3]] for a in accounts}
    outcomes = {}
    for tid, src, dst, amount, *_ in sorted(transfers, key=lambda t: t[0]):
        f, r = state.get(src), state.get(dst)

        def inactive(acc):
            return acc is not None and acc[1] is not None and acc[1].lower() != "active"

        if src is None or dst is None or amount is None:
            outcome = "Rejected: missing argument"
        elif inactive(f) or inactive(r):
            outcome = "One or both accounts are not active"
        elif f is not None and f[0] is not None and f[0] < amount:
            outcome = "Insufficient funds"
        elif f is None or r is None:
            outcome = "Unknown account"
        else:
            outcome = "Success"
            if f[0] is not None:
                f[0] -= amount
            if r[0] is not None:
                r[0] += amount
        outcomes[tid] = outcome
    return outcomes, {k: v[0] for k, v in state.items()}


def random_case(seed: int, n_accounts: int = 12, n_transfers: int = 120):
    rng = random.Random(seed)
    statuses = ["Active"] * 6 + ["active", "Frozen", "Closed", None]
    accounts = []
    for i in range(1, n_accounts + 1):
        balance = None if rng.random() < 0.1 else Decimal(rng.randint(0, 500)) / 2
        accounts.append((i, f"acct {i}", balance, rng.choice(statuses), None))
    transfers = []
    for t in range(1, n_transfers + 1):
        src = rng.choice([*range(1, n_accounts + 1), n_accounts + 5, None])
        dst = rng.choice([*range(1, n_accounts + 1), n_accounts + 7, None, src])
        # One hot sender and one hot receiver take a large share of requests.
        if rng.random() < 0.3:
            src = 1
        if rng.random() < 0.3:
            dst = 2
        amount = rng.choice([None, Decimal(0), Decimal(-5), *[Decimal(rng.randint(1, 300)) / 4] * 6])
        transfers.append((t * 3, src, dst, amount, None, "app"))
    rng.shuffle(transfers)
    return accounts, transfers


def run(spark, accounts, transfers, **options):
    a = spark.createDataFrame(accounts, ACCOUNTS)
    t = spark.createDataFrame(transfers, TRANSFERS)
    outcomes = ops.settle_transfers(t, a, **options)
    got = {r.transfer_id: r.outcome for r in outcomes.select("transfer_id", "outcome").collect()}
    balances = {r.account_id: r.balance for r in ops.settled_balances(a, outcomes).collect()}
    return got, balances


@pytest.mark.parametrize("seed", range(6))
def test_random_requests_settle_like_a_serial_loop(spark, seed):
    accounts, transfers = random_case(seed)
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    got_outcomes, got_balances = run(spark, accounts, transfers)
    assert got_outcomes == want_outcomes
    assert got_balances == want_balances


@pytest.mark.parametrize("options", [{"block_ids": 40}, {"block_ids": 7, "delta_rows": 0, "hot_rows": 20, "range_ids": 50}])
def test_requests_settled_in_blocks_give_the_same_outcomes(spark, options):
    accounts, transfers = random_case(11)
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    got_outcomes, got_balances = run(spark, accounts, transfers, patience=1, **options)
    assert got_outcomes == want_outcomes
    assert got_balances == want_balances


def test_a_long_chain_of_transfers_takes_few_rounds(spark, monkeypatch):
    """The first of 10,000 transfers is refused, so each account behind it lacks the money that it passes on."""
    written, cut = [], ops.cut_lineage
    monkeypatch.setattr(ops, "cut_lineage", lambda *given: written.append(1) or cut(*given))
    accounts = [(i, "a", Decimal(0), "Active", None) for i in range(10_001)]
    transfers = [(i, i, i + 1, Decimal(5), None, "x") for i in range(10_000)]
    outcomes, _ = run(spark, accounts, transfers, patience=3)
    assert set(outcomes.values()) == {"Insufficient funds"}
    assert len(written) < 12


def test_credit_from_an_earlier_transfer_funds_a_later_one(spark):
    accounts = [(1, "a", Decimal("0.00"), "Active", None), (2, "b", Decimal("50.00"), "Active", None)]
    transfers = [
        (1, 1, 2, Decimal("10.00"), None, "x"),  # refused: 1 is empty
        (2, 2, 1, Decimal("50.00"), None, "x"),  # whole balance may be spent
        (3, 1, 2, Decimal("30.00"), None, "x"),  # funded by transfer 2
        (4, 1, 1, Decimal("15.00"), None, "x"),  # self-transfer: checked, no net change
        (5, 1, 2, Decimal("20.01"), None, "x"),  # 20.00 left: refused
    ]
    got, balances = run(spark, accounts, transfers)
    assert got == {
        1: "Insufficient funds",
        2: "Success",
        3: "Success",
        4: "Success",
        5: "Insufficient funds",
    }
    assert balances == {1: Decimal("20.00"), 2: Decimal("30.00")}


def _table(path, schema):
    t = pq.read_table(path).select(schema.fieldNames())
    return [tuple(r.values()) for r in t.to_pylist()]


def test_real_tables_settle_like_a_serial_loop(spark, medium_dir):
    accounts = _table(f"{medium_dir}/accounts.parquet", ACCOUNTS)
    transfers = _table(f"{medium_dir}/transfers.parquet", TRANSFERS)
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    got_outcomes, got_balances = run(spark, accounts, transfers)
    assert got_outcomes == want_outcomes
    assert got_balances == want_balances


def test_final_balances_of_the_stored_accounts(spark, small_dir):
    accounts, transfers = (_table(f"{small_dir}/{n}.parquet", s) for n, s in (("accounts", ACCOUNTS), ("transfers", TRANSFERS)))
    got = {r.account_id: r.balance for r in plans.settled_account_balances(spark, small_dir).collect()}
    assert got == serial_settlement(accounts, transfers)[1]


def test_audit_text_for_every_request(spark):
    accounts, transfers = random_case(11)
    want_outcomes, _ = serial_settlement(accounts, transfers)
    t = spark.createDataFrame(transfers, TRANSFERS)
    outcomes = ops.settle_transfers(t, spark.createDataFrame(accounts, ACCOUNTS))
    as_of = dt.datetime(2025, 6, 30, 18, 0)
    got = {r.transfer_id: (r.txn_detail, r.log_time) for r in ops.transfer_audit_log(outcomes, as_of).collect()}
    for tid, src, dst, amount, *_ in transfers:
        head = "Transfer success: " if want_outcomes[tid] == "Success" else "Transfer failed: "
        text = None if None in (src, dst, amount) else f"{head}{src} -> {dst}, Amount: {amount:.2f}"
        assert got[tid] == (text, as_of)


def test_transaction_log_numbers_successes_in_request_order(spark):
    accounts, transfers = random_case(12)
    want_outcomes, _ = serial_settlement(accounts, transfers)
    outcomes = ops.settle_transfers(
        spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame(accounts, ACCOUNTS)
    )
    log = ops.transaction_log(outcomes, dt.datetime(2025, 6, 30)).orderBy("txn_id").collect()
    assert [r.transfer_id for r in log] == sorted(t for t, o in want_outcomes.items() if o == "Success")
    assert [r.txn_id for r in log] == list(range(1, len(log) + 1))


@pytest.mark.parametrize("seed", range(4))
def test_hot_accounts_walked_in_ranges_settle_like_a_serial_loop(spark, seed):
    accounts, transfers = random_case(100 + seed, n_accounts=6, n_transfers=150)
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    a = spark.createDataFrame(accounts, ACCOUNTS)
    t = spark.createDataFrame(transfers, TRANSFERS)
    # Tiny limits make the busiest accounts "hot" and cut them into many ranges.
    outcomes = ops.settle_transfers(t, a, hot_rows=15, range_ids=40)
    got = {r.transfer_id: r.outcome for r in outcomes.select("transfer_id", "outcome").collect()}
    balances = {r.account_id: r.balance for r in ops.settled_balances(a, outcomes).collect()}
    assert got == want_outcomes
    assert balances == want_balances


def test_settlement_leaves_only_its_result_behind(spark):
    from ledgerline.sources.storage import shared_dir

    accounts, transfers = random_case(21)
    lineage = os.path.join(shared_dir(spark).replace("file:", ""), "ledgerline-lineage")
    before = set(os.listdir(lineage)) if os.path.isdir(lineage) else set()
    outcomes = ops.settle_transfers(
        spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame(accounts, ACCOUNTS)
    )
    assert outcomes.count() == len(transfers)
    assert len(set(os.listdir(lineage)) - before) == 1


@pytest.mark.parametrize("seed", range(4))
def test_rounds_that_rewalk_only_changed_accounts_settle_like_a_serial_loop(spark, seed):
    accounts, transfers = random_case(200 + seed, n_accounts=10, n_transfers=160)
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    a = spark.createDataFrame(accounts, ACCOUNTS)
    t = spark.createDataFrame(transfers, TRANSFERS)
    # delta_rows=0 makes every round after the first re-walk only changed accounts;
    # odd seeds also cut the busiest accounts into ranges.
    hot = dict(hot_rows=15, range_ids=40) if seed % 2 else {}
    outcomes = ops.settle_transfers(t, a, delta_rows=0, **hot)
    got = {r.transfer_id: r.outcome for r in outcomes.select("transfer_id", "outcome").collect()}
    balances = {r.account_id: r.balance for r in ops.settled_balances(a, outcomes).collect()}
    assert got == want_outcomes
    assert balances == want_balances


def test_real_tables_settle_like_a_serial_loop_with_partial_rounds(spark, medium_dir):
    accounts = _table(f"{medium_dir}/accounts.parquet", ACCOUNTS)
    transfers = _table(f"{medium_dir}/transfers.parquet", TRANSFERS)
    want_outcomes, _ = serial_settlement(accounts, transfers)
    outcomes = ops.settle_transfers(
        spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame(accounts, ACCOUNTS), delta_rows=0
    )
    assert {r.transfer_id: r.outcome for r in outcomes.collect()} == want_outcomes


def test_large_balances_keep_their_cents_in_ranged_walks(spark):
    """Cents beyond 2**53 would be rounded as floating point numbers."""
    big = Decimal("9999999999999.01")
    accounts = [(i, f"a{i}", big, "Active", None) for i in (1, 2, 3)]
    transfers = [(3 * i, 1 + i % 3, 1 + (i + 1) % 3, big - i % 5 if i % 4 == 0 else Decimal("0.01") * i, None, "x") for i in range(1, 90)]
    want_outcomes, want_balances = serial_settlement(accounts, transfers)
    a, t = spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(transfers, TRANSFERS)
    outcomes = ops.settle_transfers(t, a, hot_rows=5, range_ids=40)
    assert {r.transfer_id: r.outcome for r in outcomes.collect()} == want_outcomes
    assert {r.account_id: r.balance for r in ops.settled_balances(a, outcomes).collect()} == want_balances
