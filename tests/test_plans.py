"""Physical plans: no cartesian products, pushed filters, pruned columns, top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import members, shop, social
from tests.test_reference_sql import CASES


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_cartesian_product(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


TOP_K = [
    shop.newest_in_stock,
    shop.cheapest_in_category,
    shop.best_sellers,
    members.first_members,
    social.top_liked_today,
    social.posts_by_tag_substring,
    social.posts_by_tag_word,
    social.member_posts_word,
    social.trending_posts,
]


@pytest.mark.parametrize("job", TOP_K, ids=[j.__name__ for j in TOP_K])
def test_top_k_keeps_k_rows_per_task_instead_of_sorting_everything(spark, small_dir, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(shop.large_orders_after(spark, small_dir))
    assert "GreaterThan(total_amount,400000.00)" in plan
    assert "GreaterThan(order_date,2025-01-31T00:00)" in plan
    plan = plan_of(shop.revenue_by_category(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan
    plan = plan_of(social.member_posts_containing(spark, small_dir))
    assert "EqualTo(member_id,5)" in plan


def test_flagship_sums_per_product_before_the_catalogue_join(spark, small_dir):
    plan = plan_of(shop.revenue_by_category(spark, small_dir))
    tree = plan[: plan.index("\n\n")].splitlines()
    join_at = next(i for i, line in enumerate(tree) if "Join Inner" in line)
    first_scan = next(i for i in range(join_at, len(tree)) if "Scan parquet" in tree[i])
    # The join's first input is the per-product sum, not the raw order lines.
    assert any("HashAggregate" in line for line in tree[join_at + 1 : first_scan])


def test_top_posts_per_day_limits_each_day_before_the_day_shuffle(spark, small_dir):
    plan = plan_of(social.top_posts_per_day(spark, small_dir))
    tree = plan[: plan.index("\n\n")]
    assert tree.count("WindowGroupLimit") == 2
