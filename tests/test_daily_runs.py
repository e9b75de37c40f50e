"""Day jobs resume after a stop without applying anything twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.plans import bank, hotel, social


def _count(spark, path):
    return spark.read.parquet(path).count()


def _balances(spark, small_dir, out_dir, run_id):
    run = bank.bank_settlement_run(spark, small_dir, out_dir=out_dir, run_id=run_id)
    return {r.account_id: r.balance for r in run.collect()}


def test_bank_settlement_rerun_applies_nothing_twice(spark, small_dir, out_dir):
    first = _balances(spark, small_dir, out_dir, "d1")
    txns = _count(spark, os.path.join(out_dir, "transactions", "run_id=d1"))
    audit = _count(spark, os.path.join(out_dir, "audit_log", "run_id=d1"))
    again = _balances(spark, small_dir, out_dir, "d1")
    assert again == first
    assert _count(spark, os.path.join(out_dir, "transactions", "run_id=d1")) == txns
    assert _count(spark, os.path.join(out_dir, "audit_log", "run_id=d1")) == audit
    outcomes = spark.read.parquet(os.path.join(out_dir, "settlement_outcomes", "run_id=d1"))
    assert txns == outcomes.where(F.col("outcome") == "Success").count()
    assert audit == outcomes.count()


def test_bank_settlement_resumes_after_a_stop_between_steps(spark, small_dir, out_dir):
    # A stop after the outcomes were committed: only the outcomes exist.
    transfers, accounts = (
        spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("transfers", "accounts")
    )
    from ledgerline.operators import bank as ops
    from ledgerline.sources.storage import write_once

    committed = os.path.join(out_dir, "settlement_outcomes", "run_id=d2")
    write_once(ops.settle_transfers(transfers, accounts), committed)
    resumed = bank.bank_settlement_run(spark, small_dir, out_dir=out_dir, run_id="d2")
    fresh = bank.bank_settlement_run(spark, small_dir, out_dir=os.path.join(out_dir, "fresh"), run_id="d2")
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in fresh.collect())


def test_hotel_day_rerun_is_stable(spark, small_dir, out_dir):
    first = sorted(tuple(r) for r in hotel.hotel_daily_run(spark, small_dir, out_dir=out_dir).collect())
    again = sorted(tuple(r) for r in hotel.hotel_daily_run(spark, small_dir, out_dir=out_dir).collect())
    assert first == again
    steps = {r[0] for r in first}
    assert steps <= {"request", "cancel", "invoice"} and "request" in steps


def test_social_summaries_build(spark, small_dir, out_dir):
    counts = {r.table_name: r.rows for r in social.build_social_summaries(spark, small_dir, out_dir=out_dir).collect()}
    assert set(counts) == {"hashtags", "post_hashtags", "popular_posts_daily", "top_posts_today"}
    assert all(n > 0 for n in counts.values())


def test_invoices_of_a_later_day_continue_the_numbering(spark, small_dir, out_dir):
    first = hotel.generate_invoices(spark, small_dir, as_of="2025-12-30 10:00:00", out_dir=out_dir)
    n = first.count()
    both = hotel.generate_invoices(spark, small_dir, as_of="2025-12-31 10:00:00", out_dir=out_dir)
    ids = sorted(r.invoice_id for r in both.collect())
    assert ids == list(range(1, 2 * n + 1))
    again = hotel.generate_invoices(spark, small_dir, as_of="2025-12-31 10:00:00", out_dir=out_dir)
    assert again.count() == 2 * n


def test_candidate_view_shows_inputs_added_after_it_was_created(spark, small_dir):
    import shutil
    import tempfile

    from ledgerline.plans import members

    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("members", "jobs"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(raw, f"{name}.parquet"))
    apps = spark.read.parquet(os.path.join(small_dir, "applications.parquet"))
    folder = os.path.join(raw, "applications.parquet")
    apps.write.parquet(folder)
    view = members.candidate_job_view(spark, raw, view_name="candidate_job_view_live")
    before = view.count()
    one = apps.join(spark.read.parquet(os.path.join(small_dir, "members.parquet")).select(
        F.col("member_id").alias("candidate_id")), "candidate_id", "left_semi").limit(1)
    one.withColumn("app_id", F.lit(10**15)).write.mode("append").parquet(folder)
    assert spark.table("candidate_job_view_live").count() == before + 1


def test_command_line_runner_writes_a_job_result(spark, small_dir, out_dir):
    from ledgerline.run import main

    target = os.path.join(out_dir, "revenue")
    assert main(["shop.revenue_by_category", small_dir, target]) == 0
    assert spark.read.parquet(target).count() == shop_revenue_rows(spark, small_dir)
    target = os.path.join(out_dir, "first")
    assert main(["members.first_members", small_dir, target, "--n", "3"]) == 0
    assert spark.read.parquet(target).count() == 3
    target = os.path.join(out_dir, "cancelled")
    assert main(["hotel.cancel_bookings", small_dir, target, "--booking_ids", "1,2",
                 "--out_dir", os.path.join(out_dir, "work")]) == 0
    assert spark.read.parquet(target).where("status = 'Cancelled' AND booking_id IN (1, 2)").count() == 2


def shop_revenue_rows(spark, small_dir):
    from ledgerline.plans import shop

    return shop.revenue_by_category(spark, small_dir).count()


def test_a_second_hotel_day_cancels_its_own_bookings(spark, small_dir, out_dir):
    for day, ids in (("2025-12-30", [1, 2]), ("2025-12-31", [3, 4])):
        run = hotel.hotel_daily_run(spark, small_dir, ids, as_of=f"{day} 10:00:00", out_dir=out_dir)
        assert {r.booking_id: r.outcome for r in run.where("step = 'cancel'").collect()} == dict.fromkeys(ids, "Cancelled")


def test_a_second_list_of_invoices_on_one_day_is_appended(spark, small_dir, out_dir):
    one, two = ([r.booking_id for r in spark.read.parquet(os.path.join(small_dir, "bookings.parquet")).where(
        f"status = 'Confirmed' and check_out > check_in and booking_id % 2 = {k}").orderBy("booking_id").limit(3).collect()]
        for k in (0, 1))
    for ids in (one, two, two):
        out = hotel.generate_invoices(spark, small_dir, "2025-12-30 10:00:00", ids, out_dir)
    rows = out.collect()
    assert {r.booking_id for r in rows} <= {*one, *two}
    assert {r.booking_id for r in rows} & set(two)
    assert sorted(r.invoice_id for r in rows) == list(range(1, len(rows) + 1))


def test_a_second_settlement_continues_the_transaction_ids(spark, small_dir, out_dir):
    for run_id in ("d1", "d2"):
        bank.settle_transfers(spark, small_dir, out_dir=out_dir, run_id=run_id)
    ids = [r.txn_id for r in spark.read.parquet(os.path.join(out_dir, "transactions")).select("txn_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_a_second_night_builds_new_summaries(spark, small_dir, out_dir):
    """One more tag in the posts is in the next night's dictionary."""
    import datetime as dt
    import tempfile

    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("posts", "post_events"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(f"{raw}/{name}.parquet")
    counts = []
    for _ in range(2):
        built = social.build_social_summaries(spark, raw, out_dir=out_dir).collect()
        counts.append({r.table_name: r.rows for r in built})
        post = spark.read.parquet(f"{raw}/posts.parquet").limit(1).withColumns({
            "post_id": F.lit(10**15), "hashtags": F.lit("#madeupfornight2"), "created_at": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"),
        })
        post.write.mode("append").parquet(f"{raw}/posts.parquet")
    assert counts[1]["hashtags"] == counts[0]["hashtags"] + 1
    assert counts[1]["top_posts_today"] == 1


def test_member_files_hold_the_status_column(spark, small_dir, out_dir):
    import glob

    from ledgerline.plans import members

    members.add_member_status(spark, small_dir, out_dir=out_dir)
    (folder,) = glob.glob(f"{out_dir}/add_member_status-*/members")
    assert spark.read.parquet(folder).where("status = 'active'").count() == _count(spark, f"{small_dir}/members.parquet")
