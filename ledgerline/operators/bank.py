"""Wallet transfers: validation, ordered settlement, audit text and labels.

Settlement in request order.  Whether a transfer is funded depends on which
earlier transfers succeeded, including credits from other accounts, so one
running sum over the requests is not enough.  The operator splits the work
along the two kinds of dependency:

* Within one sending account the decisions form a ledger walk: credits
  raise the balance, a debit that fits is taken, one that does not is
  refused and changes nothing.  Given the credits, this walk is a single
  ordered pass.  Rows are hash-partitioned by account and sorted by request
  id, and ``mapInPandas`` streams each partition batch by batch, carrying
  the running balance across batches, so no ledger has to fit in memory.
  A very busy account is cut into ranges of request ids that are walked in
  parallel, each from the balance the previous round's decisions imply.
* Between accounts, credits come from other senders' successes.  Starting
  from "every request that passes the static checks succeeds", each round
  walks every ledger with the credits implied by the previous round, until
  no decision changes.  A decision depends only on earlier requests, so the
  number of rounds is bounded by the longest chain of credits that flip a
  later decision across accounts, not by the number of requests.  On a
  large ledger a round after the first re-walks only the accounts whose
  inputs changed (the receivers of flipped credits), so later rounds touch
  a shrinking fraction of the data.  Each round's decisions are written to
  the shared folder, so a lost executor costs at most one round and plans do
  not grow.  Chains that are still open after a few rounds are settled in
  blocks of neighbouring requests, so their length does not add rounds.

Checks that do not depend on balances (missing arguments, inactive or
unknown accounts) are decided once, up front.
"""

from __future__ import annotations

from itertools import count

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.clock import instant
from ledgerline.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_bounded
from ledgerline.operators.sequence import assign_dense_ids, prefix_aggregate
from ledgerline.operators.tables import lookup_by_key
from ledgerline.sources.storage import cut_lineage, remove_made

MISSING_ARGUMENT = "Rejected: missing argument"
NOT_ACTIVE = "One or both accounts are not active"
INSUFFICIENT = "Insufficient funds"
UNKNOWN_ACCOUNT = "Unknown account"
SUCCESS = "Success"

def _judged(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with the stored state of both accounts and the static verdict."""
    acct = accounts.select("account_id", "balance", "status")
    sender = acct.select(
        F.col("account_id").alias("from_account"),
        F.lit(True).alias("_f_exists"),
        F.col("balance").alias("_f_balance"),
        F.col("status").alias("_f_status"),
    )
    receiver = acct.select(
        F.col("account_id").alias("to_account"),
        F.lit(True).alias("_t_exists"),
        F.col("status").alias("_t_status"),
    )

    def inactive(status: str) -> F.Column:
        return F.col(status).isNotNull() & (F.lower(F.col(status)) != F.lit("active"))

    j = (
        transfers.select("transfer_id", "from_account", "to_account", "amount")
        .join(sender, "from_account", "left")
        .join(receiver, "to_account", "left")
    )
    missing = (
        F.col("from_account").isNull() | F.col("to_account").isNull() | F.col("amount").isNull()
    )
    not_active = (F.coalesce("_f_exists", F.lit(False)) & inactive("_f_status")) | (
        F.coalesce("_t_exists", F.lit(False)) & inactive("_t_status")
    )
    unknown = F.col("_f_exists").isNull() | F.col("_t_exists").isNull()
    return j.select(
        "transfer_id",
        "from_account",
        "to_account",
        "amount",
        "_f_balance",
        F.col("_f_exists").isNotNull().alias("_f_exists"),
        F.when(missing, F.lit(MISSING_ARGUMENT))
        .when(not_active, F.lit(NOT_ACTIVE))
        .alias("_static_fail"),
        unknown.alias("_unknown"),
    )


def _finish(judged: DataFrame, balance_before: str | None) -> F.Column:
    """Outcome from the static verdict and the sender's balance before the request."""
    short = F.lit(False)
    if balance_before is not None:
        short = F.coalesce(F.col(balance_before) < F.col("amount"), F.lit(False))
    return (
        F.when(F.col("_static_fail").isNotNull(), F.col("_static_fail"))
        .when(short, F.lit(INSUFFICIENT))
        .when(F.col("_unknown"), F.lit(UNKNOWN_ACCOUNT))
        .otherwise(F.lit(SUCCESS))
    )


def validate_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Judge each request alone against the stored balances and statuses."""
    j = _judged(transfers, accounts).withColumn(
        "_before", F.when(F.col("_f_exists"), F.col("_f_balance"))
    )
    return j.select("transfer_id", _finish(j, "_before").alias("outcome"))


_WALK_SCHEMA = "transfer_id long, _ok boolean, _changed boolean"


def _walk_ledgers(batches):
    """Walk each account's rows in order; yield one decision per request.

    Rows arrive sorted by (_acct, _range, _seq, _kind) and carry integer
    cents; each (account, range) is walked on its own.  A credit row (_kind 0)
    raises the balance; a request row (_kind 1) is funded when the balance
    covers its amount, and a funded mover is debited unless it pays itself.
    Credits before a walk's first request are held until its starting balance
    is known from that request (``_start``).  ``_changed`` tells whether the
    decision differs from the previous round's (``_was``).
    """
    import pandas as pd

    key, balance, pending = None, None, 0
    for pdf in batches:
        ids, oks, changed = [], [], []
        for a, rng, kind, seq, cents, start, mover, self_pay, was in zip(
            pdf["_acct"].tolist(), pdf["_range"].tolist(), pdf["_kind"].tolist(),
            pdf["_seq"].tolist(), pdf["_cents"].tolist(), pdf["_start"].tolist(),
            pdf["_mover"].tolist(), pdf["_self"].tolist(), pdf["_was"].tolist(),
        ):
            if (a, rng) != key:
                key, balance, pending = (a, rng), None, 0
            if kind == 0:
                if balance is None:
                    pending += cents
                else:
                    balance += cents
                continue
            if balance is None:
                balance = int(start) + pending
            funded = balance >= cents
            if funded and mover and not self_pay:
                balance -= cents
            ids.append(seq)
            oks.append(funded)
            # Before the first round every request is assumed to succeed.
            changed.append((True if was is None else bool(was)) != funded)
        if ids:
            yield pd.DataFrame({"transfer_id": ids, "_ok": oks, "_changed": changed})


def _walk_block(batches):
    """Decide the requests of one block, which arrive in order, with the balances of all its accounts at hand."""
    import pandas as pd

    moved: dict[int, int] = {}  # cents that each account gained since the block's start
    for pdf in batches:
        ids, oks, changed = [], [], []
        for seq, sender, receiver, cents, start, needs_check, mover, paying, self_pay, was in zip(
            *(pdf[c].tolist() for c in _BLOCK_COLUMNS)
        ):
            funded = True
            if needs_check:
                funded = int(start) + moved.get(sender, 0) >= cents
                if funded and mover and not self_pay:
                    moved[sender] = moved.get(sender, 0) - cents
                ids.append(seq)
                oks.append(funded)
                changed.append((True if was is None else bool(was)) != funded)
            if funded and paying:
                moved[receiver] = moved.get(receiver, 0) + cents
        if ids:
            yield pd.DataFrame({"transfer_id": ids, "_ok": oks, "_changed": changed})


_BLOCK_COLUMNS = [
    "transfer_id", "from_account", "to_account", "_cents", "_start", "_needs_check", "_mover", "_paying", "_self", "_was",
]


def _settled_block(active: DataFrame, decided: DataFrame, first: int, ids: int) -> DataFrame:
    """Final decisions for the ``ids`` request ids from ``first`` on, given that all earlier ones are final.

    One task walks the block, so ``ids`` bounds its work and memory.
    """
    known = active.where(F.col("transfer_id") < first + ids).join(
        decided.select("transfer_id", F.col("_ok").alias("_was")), "transfer_id", "left"
    )
    block = known.where(F.col("transfer_id") >= first)
    applied = known.where((F.col("transfer_id") < first) & F.coalesce("_was", F.lit(True)))
    net = (
        applied.where(F.col("_mover") & ~F.col("_self")).select("from_account", (-F.col("_cents")).alias("_net"))
        .unionByName(applied.where("_paying").select(F.col("to_account").alias("from_account"), F.col("_cents").alias("_net")))
        .groupBy("from_account").agg(F.sum("_net").alias("_net"))
    )
    return (
        block.join(net, "from_account", "left").withColumn("_start", F.coalesce("_start", F.lit(0)) + F.coalesce("_net", F.lit(0)))
        .select(_BLOCK_COLUMNS).repartition(1).sortWithinPartitions("transfer_id").mapInPandas(_walk_block, _WALK_SCHEMA)
    )


def _cents(c: str) -> F.Column:
    return (F.col(c) * 100).cast("long")


def settle_transfers(
    transfers: DataFrame,
    accounts: DataFrame,
    hot_rows: int = 1 << 20,
    range_ids: int = 1 << 20,
    delta_rows: int = 1 << 22,
    patience: int = 8,
    block_ids: int = 1 << 18,
) -> DataFrame:
    """Outcome of every request handled in transfer_id order.

    Returns (transfer_id, from_account, to_account, amount, outcome), cut from
    its lineage (materialised in the shared checkpoint folder).

    An account whose ledger has more than ``hot_rows`` rows is walked in
    ranges of ``range_ids`` request ids, in parallel: each range starts from
    the stored balance plus the net effect of the earlier ranges under the
    previous round's decisions.  The fixed point is unchanged (a decision
    still depends only on earlier ones), so no task ever holds more than one
    range of a hot account.

    Each round joins the previous decisions onto the rows that need them
    (requests to re-decide, credits of paying transfers), walks the ledgers,
    and writes the new decisions while an observed metric counts those that
    changed; the fixed point is reached when none did.  When the ledger has
    more than ``delta_rows`` rows, rounds after the first re-walk only the
    accounts whose inputs changed and merge their decisions into the rest;
    smaller ledgers are simply walked whole every round, which costs fewer
    jobs.

    A round carries a changed decision on by one transfer, so a long chain of
    transfers that fund each other would take as many rounds.  From round
    ``patience`` on, the ``block_ids`` requests behind the first changed one
    are therefore settled together, in order.
    """
    spark = transfers.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Intermediate tables written by this call; removed once the result is.
    made: list[str] = []
    judged = cut_lineage(
        _judged(transfers, accounts).withColumn(
            "_needs_check",
            F.col("_static_fail").isNull() & F.col("_f_exists") & F.col("_f_balance").isNotNull(),
        ).withColumn("_mover", F.col("_static_fail").isNull() & ~F.col("_unknown")),
        made,
    )
    # Credits matter only to accounts with requests to re-decide; a busy
    # receiving account that never sends gets no credit rows at all.
    checked = (
        judged.where("_needs_check")
        .select(F.col("from_account").alias("to_account"), F.lit(True).alias("_to_checked"))
        .distinct()
    )
    flagged = judged.join(checked, "to_account", "left")
    paying = (
        F.col("_mover")
        & (F.col("from_account") != F.col("to_account"))
        & F.coalesce("_to_checked", F.lit(False))
    )
    # Only requests to re-decide and transfers that credit such an account
    # take part in the rounds.
    sizing = Observation()
    active = cut_lineage(
        flagged.where(F.col("_needs_check") | paying)
        .select(
            "transfer_id", "from_account", "to_account", "_needs_check", "_mover",
            paying.alias("_paying"),
            (F.col("from_account") == F.col("to_account")).alias("_self"),
            _cents("amount").alias("_cents"),
            _cents("_f_balance").alias("_start"),
        )
        .observe(sizing, (F.count_if("_needs_check") + F.count_if("_paying")).alias("ledger_rows")),
        made,
    )

    keep = list(made)
    ledger_rows = (
        active.where("_needs_check").select(F.col("from_account").alias("_acct"))
        .unionByName(active.where("_paying").select(F.col("to_account").alias("_acct")))
    )
    hot_accounts = None
    # No account can be hot while the whole ledger is smaller than hot_rows.
    if sizing.get["ledger_rows"] > hot_rows:
        counting = Observation()
        hot = cut_lineage(
            ledger_rows.groupBy("_acct").count().where(F.col("count") > hot_rows)
            .select("_acct", F.lit(True).alias("_hot"))
            .observe(counting, F.count(F.lit(1)).alias("hot")),
            made,
        )
        # At most (ledger rows / hot_rows) accounts can be hot, so the set is
        # small; it is broadcast after a size check and joined plainly beyond it.
        keep.append(made[-1])
        if counting.get["hot"]:
            small = broadcast_if_bounded(hot)
            hot_accounts = small if small is not None else hot

    def ranged(rows: DataFrame) -> DataFrame:
        """Rows with their walk range and the starting balance of that range."""
        if hot_accounts is None:
            return rows.withColumn("_range", F.lit(0).cast("long"))
        rows = rows.join(hot_accounts, "_acct", "left").withColumn(
            "_range",
            F.when(F.col("_hot"), F.floor(F.col("_seq") / F.lit(range_ids)))
            .otherwise(F.lit(0))
            .cast("long"),
        )
        assumed_ok = F.coalesce("_was", F.lit(True)) & F.col("_mover") & ~F.col("_self")
        effect = (
            F.when(F.col("_kind") == 0, F.col("_cents"))
            .when(assumed_ok, -F.col("_cents"))
            .otherwise(F.lit(0))
        )
        per_range = rows.where("_hot").groupBy("_acct", "_range").agg(F.sum(effect).alias("_net"))
        earlier = (
            Window.partitionBy("_acct").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = per_range.select(
            "_acct", "_range", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_offset")
        )
        return (
            rows.join(offsets, ["_acct", "_range"], "left")
            .withColumn("_start", F.col("_start") + F.coalesce("_offset", F.lit(0)))
            .drop("_hot", "_offset")
        )

    def only(rows: DataFrame, column: str, accounts: DataFrame | None) -> DataFrame:
        """Rows whose ``column`` names one of ``accounts`` (all rows when None)."""
        if accounts is None:
            return rows
        return rows.join(accounts.select(F.col("_acct").alias(column)), column, "left_semi")

    def with_previous(rows: DataFrame, decided: DataFrame | None) -> DataFrame:
        if decided is None:
            return rows.withColumn("_was", F.lit(None).cast("boolean"))
        return rows.join(
            decided.select("transfer_id", F.col("_ok").alias("_was")), "transfer_id", "left"
        )

    def walk(decided: DataFrame | None, dirty: DataFrame | None) -> DataFrame:
        """Decisions for the requests of the ``dirty`` accounts (all when None)."""
        if dirty is None:
            # Every ledger: one join brings the previous decisions to all rows.
            both = with_previous(active, decided)
            own, incoming = both.where("_needs_check"), both.where("_paying")
        else:
            own = with_previous(only(active.where("_needs_check"), "from_account", dirty), decided)
            incoming = with_previous(only(active.where("_paying"), "to_account", dirty), decided)
        requests = own.select(
            F.col("from_account").alias("_acct"), F.col("transfer_id").alias("_seq"),
            F.lit(1).alias("_kind"), "_cents", "_start", "_mover", "_self", "_was",
        )
        # A paying transfer credits its receiver unless it was refused last round.
        refused = F.col("_needs_check") & ~F.coalesce("_was", F.lit(True))
        credits = incoming.where(~refused).select(
            F.col("to_account").alias("_acct"), F.col("transfer_id").alias("_seq"),
            F.lit(0).alias("_kind"), "_cents",
            F.lit(0).cast("long").alias("_start"),
            F.lit(None).cast("boolean").alias("_mover"),
            F.lit(None).cast("boolean").alias("_self"),
            F.lit(None).cast("boolean").alias("_was"),
        )
        return (
            ranged(requests.unionByName(credits))
            .repartition(n_parts, "_acct", "_range")
            .sortWithinPartitions("_acct", "_range", "_seq", "_kind")
            .mapInPandas(_walk_ledgers, _WALK_SCHEMA)
        )

    def touched(fresh: DataFrame) -> DataFrame:
        """Accounts whose walk inputs the changed decisions alter: receivers of
        flipped credits, and busy accounts walked in ranges whose own decisions
        moved the starting balance of later ranges."""
        flipped = fresh.where("_changed").select("transfer_id")
        receivers = active.where("_paying").join(flipped, "transfer_id", "left_semi").select(
            F.col("to_account").alias("_acct")
        )
        if hot_accounts is None:
            return receivers.distinct()
        senders = active.where("_needs_check").join(flipped, "transfer_id", "left_semi").select(
            F.col("from_account").alias("_acct")
        ).join(hot_accounts.select("_acct"), "_acct", "left_semi")
        return receivers.unionByName(senders).distinct()

    # Round one walks every ledger.  On a large ledger later rounds re-walk
    # only the accounts whose inputs changed; every other account would
    # repeat its decisions.
    delta = sizing.get["ledger_rows"] > delta_rows
    decided, dirty = None, None
    # A round settles at least the lowest open request, so the rounds come to an end.
    for rounds in count(1):
        watch = Observation()
        fresh = cut_lineage(
            walk(decided, dirty).observe(
                watch, F.count_if("_changed").alias("changed"), F.min(F.when(F.col("_changed"), F.col("transfer_id"))).alias("first")
            ),
            made,
        )
        stale = [p for p in made[:-1] if p not in keep]
        if decided is None or not delta:
            decided = fresh.select("transfer_id", "_ok")
        else:
            decided = cut_lineage(
                decided.join(fresh.select("transfer_id"), "transfer_id", "left_anti")
                .unionByName(fresh.select("transfer_id", "_ok")),
                made,
            )
        if watch.get["changed"] == 0:
            break
        if rounds >= patience:
            block = cut_lineage(_settled_block(active, decided, watch.get["first"], block_ids), made)
            decided = cut_lineage(
                decided.join(block.select("transfer_id"), "transfer_id", "left_anti")
                .unionByName(block.select("transfer_id", "_ok")),
                made,
            )
            fresh = fresh.unionByName(block)
        if delta:
            counting_dirty = Observation()
            dirty = cut_lineage(
                touched(fresh).observe(counting_dirty, F.count(F.lit(1)).alias("n")), made
            )
            # Broadcast the dirty accounts when their observed number allows.
            if counting_dirty.get["n"] <= MAX_BROADCAST_KEYS:
                dirty = F.broadcast(dirty)
        # Earlier rounds' tables are read by nothing any more.
        for path in stale:
            made.remove(path)
        remove_made(spark, stale)
    final = judged.join(decided, "transfer_id", "left")
    short = F.coalesce(~F.col("_ok"), F.lit(False))
    outcome = (
        F.when(F.col("_static_fail").isNotNull(), F.col("_static_fail"))
        .when(short, F.lit(INSUFFICIENT))
        .when(F.col("_unknown"), F.lit(UNKNOWN_ACCOUNT))
        .otherwise(F.lit(SUCCESS))
    )
    result = cut_lineage(
        final.select("transfer_id", "from_account", "to_account", "amount", outcome.alias("outcome"))
    )
    remove_made(spark, made)
    return result


def settled_balances(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with stored balance plus credits minus debits of successes.

    Balances get a wider type than the stored ones, so no sum is too large.
    """
    ok = outcomes.where(F.col("outcome") == SUCCESS)
    net = (
        ok.select(F.col("from_account").alias("account_id"), (-F.col("amount")).alias("_d"))
        .unionByName(ok.select(F.col("to_account").alias("account_id"), F.col("amount").alias("_d")))
        .groupBy("account_id")
        .agg(F.sum("_d").alias("_net"))
    )
    out = accounts.join(net, "account_id", "left").withColumn(
        "balance",
        (F.col("balance") + F.coalesce("_net", F.lit(0))).cast("decimal(38,2)"),
    )
    return out.select(*accounts.columns)


def account_statements(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(transfer_id, entry, account_id, amount, balance_after): a debit and a credit per success.

    An entry's balance is the stored one plus everything that moved on the
    account up to it; a transfer debits before it credits.  A null balance
    stays null.  The running sums are cut into ranges of each account's
    entries, so an account with a large share of all transfers is no burden.
    """
    spark = outcomes.sparkSession
    made: list[str] = []
    leg = lambda entry, order, account, change: F.struct(
        F.lit(entry).alias("entry"), F.lit(order).alias("_order"), F.col(account).alias("account_id"), change.alias("_change")
    )
    entries = outcomes.where(F.col("outcome") == SUCCESS).select(
        "transfer_id", "amount",
        F.inline(F.array(leg("debit", 0, "from_account", -F.col("amount")), leg("credit", 1, "to_account", F.col("amount")))),
    )
    moved = prefix_aggregate(
        entries, key="account_id", order=["transfer_id", "_order"], value="_change", out_col="_before", how="sum", made=made
    )
    after = F.col("balance") + F.coalesce("_before", F.lit(0)) + F.col("_change")
    result = cut_lineage(
        moved.join(accounts.select("account_id", "balance"), "account_id").select(
            "transfer_id", "entry", "account_id", "amount", after.cast("decimal(38,2)").alias("balance_after")
        )
    )
    remove_made(spark, made)
    return result


def transaction_log(outcomes: DataFrame, as_of: dt.datetime, first_txn_id: int = 1) -> DataFrame:
    """One Success transaction per successful request, numbered in request order."""
    ok = outcomes.where(F.col("outcome") == SUCCESS).select(
        "transfer_id", "from_account", "to_account", "amount"
    )
    return assign_dense_ids(ok, ["transfer_id"], "txn_id", first_txn_id).select(
        "txn_id", "transfer_id", "from_account", "to_account", "amount",
        instant(as_of).alias("txn_date"), F.lit(SUCCESS).alias("status"),
    )


def transfer_audit_log(outcomes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Audit text per request: 'Transfer success: 1 -> 2, Amount: 100.00'."""
    head = F.when(F.col("outcome") == SUCCESS, F.lit("Transfer success: ")).otherwise(
        F.lit("Transfer failed: ")
    )
    detail = F.concat(
        head,
        F.col("from_account").cast("string"),
        F.lit(" -> "),
        F.col("to_account").cast("string"),
        F.lit(", Amount: "),
        F.col("amount").cast("decimal(38,2)").cast("string"),
    )
    return outcomes.select(
        "transfer_id", detail.alias("txn_detail"),
        instant(as_of).alias("log_time"),
    )


def transfer_amount_labels(transfers: DataFrame) -> DataFrame:
    """Each transfer labelled High / Normal / Low against the mean amount."""
    mean = transfers.agg(
        F.round(F.sum("amount") / F.count("amount"), 6)
    ).scalar()
    label = (
        F.when(F.col("amount") > mean, F.lit("High"))
        .when(F.col("amount") == mean, F.lit("Normal"))
        .otherwise(F.lit("Low"))
    )
    return transfers.withColumn("amount_label", label)


def account_balance_lookup(accounts: DataFrame, account_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Balance and status of the listed accounts."""
    return lookup_by_key(accounts, "account_id", account_ids, ["account_id", "balance", "status"])
