"""Every report with a fixed answer agrees with its DuckDB reference query.

Each case runs the job on the raw tables and DuckDB on the same files; rows,
column names and column types must match.  Ordered reports must also match
in order.
"""

from __future__ import annotations

import pytest

from ledgerline.plans import bank, hotel, learning, loading, members, shop, social
from ledgerline.streaming import events
from tests.compare import assert_matches

CASES = [
    # (job, reference SQL, ordered)
    (members.shortlist_clashes, members.SHORTLIST_CLASHES_SQL, False),
    (members.student_course_view, members.STUDENT_COURSE_VIEW_SQL, False),
    (shop.revenue_by_category, shop.REVENUE_BY_CATEGORY_SQL, False),
    (shop.first_order_per_member, shop.FIRST_ORDER_PER_MEMBER_SQL, False),
    (shop.spend_per_member, shop.SPEND_PER_MEMBER_SQL, False),
    (shop.big_spenders, shop.BIG_SPENDERS_SQL, False),
    (shop.city_summary, shop.CITY_SUMMARY_SQL, False),
    (shop.repeat_buyers, shop.REPEAT_BUYERS_SQL, False),
    (shop.multi_category_orders, shop.MULTI_CATEGORY_ORDERS_SQL, False),
    (shop.monthly_revenue, shop.MONTHLY_REVENUE_SQL, True),
    (shop.order_extremes, shop.ORDER_EXTREMES_SQL, False),
    (shop.order_totals, shop.ORDER_TOTALS_SQL, False),
    (shop.large_orders_after, shop.LARGE_ORDERS_AFTER_SQL, False),
    (shop.products_with_prefix, shop.PRODUCTS_WITH_PREFIX_SQL, False),
    (shop.products_with_category, shop.PRODUCTS_WITH_CATEGORY_SQL, False),
    (shop.products_category_lookup, shop.PRODUCTS_CATEGORY_LOOKUP_SQL, False),
    (shop.shipped_order_lines, shop.SHIPPED_ORDER_LINES_SQL, False),
    (shop.ordered_inactive_products, shop.ORDERED_INACTIVE_PRODUCTS_SQL, False),
    (shop.orders_with_expensive_item, shop.ORDERS_WITH_EXPENSIVE_ITEM_SQL, False),
    (shop.quantity_in_expensive_orders, shop.QUANTITY_IN_EXPENSIVE_ORDERS_SQL, False),
    (shop.orders_by_amount, shop.ORDERS_BY_AMOUNT_SQL, True),
    (shop.newest_in_stock, shop.NEWEST_IN_STOCK_SQL, True),
    (shop.cheapest_in_category, shop.CHEAPEST_IN_CATEGORY_SQL, True),
    (shop.best_sellers, shop.BEST_SELLERS_SQL, True),
    (shop.delete_orders, shop.DELETE_ORDERS_SQL, False),
    (shop.cluster_orders_by_status_date, shop.CLUSTER_ORDERS_BY_STATUS_DATE_SQL, False),
    (members.members_in_city, members.MEMBERS_IN_CITY_SQL, False),
    (members.members_missing_email, members.MEMBERS_MISSING_EMAIL_SQL, False),
    (members.members_with_referrer, members.MEMBERS_WITH_REFERRER_SQL, False),
    (members.members_without_orders, members.MEMBERS_WITHOUT_ORDERS_SQL, False),
    (members.first_members, members.FIRST_MEMBERS_SQL, True),
    (members.member_sources, members.MEMBER_SOURCES_SQL, False),
    (members.referral_downline, members.REFERRAL_DOWNLINE_SQL, False),
    (members.referral_team_sizes, members.REFERRAL_TEAM_SIZES_SQL, False),
    (members.duplicate_member_emails, members.DUPLICATE_MEMBER_EMAILS_SQL, False),
    (members.add_member_status, members.ADD_MEMBER_STATUS_SQL, False),
    (members.assign_dense_member_ids, members.ASSIGN_DENSE_MEMBER_IDS_SQL, False),
    (members.candidates_in_department, members.CANDIDATES_IN_DEPARTMENT_SQL, False),
    (members.jobs_above_any, members.JOBS_ABOVE_ANY_SQL, False),
    (members.jobs_above_all, members.JOBS_ABOVE_ALL_SQL, False),
    (members.jobs_with_salary_range, members.JOBS_WITH_SALARY_RANGE_SQL, False),
    (members.experience_level, members.EXPERIENCE_LEVEL_SQL, False),
    (members.fill_missing_phone, members.FILL_MISSING_PHONE_SQL, False),
    (members.candidate_job_view, members.CANDIDATE_JOB_VIEW_SQL, False),
    (hotel.booking_conflicts, hotel.BOOKING_CONFLICTS_SQL, False),
    (hotel.room_occupancy_by_month, hotel.ROOM_OCCUPANCY_BY_MONTH_SQL, False),
    (hotel.make_bookings, hotel.MAKE_BOOKINGS_SQL, False),
    (hotel.cancel_bookings, hotel.CANCEL_BOOKINGS_SQL, False),
    (hotel.release_rooms, hotel.RELEASE_ROOMS_SQL, False),
    (hotel.generate_invoices, hotel.GENERATE_INVOICES_SQL, False),
    (bank.validate_transfers, bank.VALIDATE_TRANSFERS_SQL, False),
    (bank.transfer_amount_labels, bank.TRANSFER_AMOUNT_LABELS_SQL, False),
    (bank.account_balance_lookup, bank.ACCOUNT_BALANCE_LOOKUP_SQL, False),
    (social.top_liked_today, social.TOP_LIKED_TODAY_SQL, True),
    (social.top_posts_snapshot, social.TOP_POSTS_SNAPSHOT_SQL, True),
    (social.trending_posts, social.TRENDING_POSTS_SQL, True),
    (social.top_posts_per_day, social.TOP_POSTS_PER_DAY_SQL, False),
    (social.monthly_views, social.MONTHLY_VIEWS_SQL, True),
    (social.posts_by_tag_substring, social.POSTS_BY_TAG_SUBSTRING_SQL, True),
    (social.posts_by_tag_word, social.POSTS_BY_TAG_WORD_SQL, True),
    (social.member_posts_containing, social.MEMBER_POSTS_CONTAINING_SQL, True),
    (social.member_posts_word, social.MEMBER_POSTS_WORD_SQL, True),
    (social.build_post_search_index, social.BUILD_POST_SEARCH_INDEX_SQL, False),
    (social.normalize_hashtags, social.NORMALIZE_HASHTAGS_SQL, False),
    (social.popular_posts_daily, social.POPULAR_POSTS_DAILY_SQL, False),
    (social.like_posts, social.LIKE_POSTS_SQL, False),
    (events.stream_post_views_by_month, events.STREAM_POST_VIEWS_BY_MONTH_SQL, False),
    (events.stream_like_requests, events.STREAM_LIKE_REQUESTS_SQL, False),
    (events.stream_daily_post_counts, events.STREAM_DAILY_POST_COUNTS_SQL, False),
    (loading.load_commerce_tables, loading.LOAD_COMMERCE_TABLES_SQL, False),
    (loading.load_social_tables, loading.LOAD_SOCIAL_TABLES_SQL, False),
    (loading.load_hotel_tables, loading.LOAD_HOTEL_TABLES_SQL, False),
    (loading.load_bank_tables, loading.LOAD_BANK_TABLES_SQL, False),
    (loading.load_hiring_tables, loading.LOAD_HIRING_TABLES_SQL, False),
    (learning.load_learning_tables, learning.LOAD_LEARNING_TABLES_SQL, False),
    (learning.enroll_students, learning.ENROLL_STUDENTS_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, medium_dir, job, sql, ordered):
    assert_matches(job(spark, medium_dir), sql, medium_dir, ordered)


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_untidy_tables(spark, odd_dir, job, sql, ordered):
    """The same on tables full of nulls, repeated rows and repeated keys."""
    assert_matches(job(spark, odd_dir), sql, odd_dir, ordered)
