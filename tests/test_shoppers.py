"""Visits, carts and return days on events made up for the test."""

import datetime as dt

from clickpulse.operators.shoppers import abandoned_carts, user_retention, user_sessions

T0 = dt.datetime(2026, 3, 1, 23, 40)
SCHEMA = "user_id string, product_id string, event_type string, price int, event_ts timestamp"


def _events(spark, rows):
    return spark.createDataFrame(
        [(u, p, kind, price, None if s is None else T0 + dt.timedelta(seconds=s)) for u, p, kind, price, s in rows],
        SCHEMA)


def test_a_pause_of_exactly_the_gap_continues_the_visit(spark):
    rows = [("a", "P", "view_product", 1, 0), ("a", "P", "purchase", 5, 1800), ("a", "P", "purchase", None, 3600),
            ("a", None, "add_to_cart", 2, 5401), ("b", "P", None, 9, 10), (None, "P", "purchase", 1, 0),
            ("b", "P", "purchase", 1, None)]
    got = sorted((r.user_id, (r.session_start - T0).seconds, (r.session_end - T0).seconds, r.events, r.views,
                  r.cart_adds, r.purchases, r.revenue) for r in user_sessions(_events(spark, rows)).collect())
    assert got == [("a", 0, 3600, 3, 1, 0, 2, 5.0), ("a", 5401, 5401, 1, 0, 1, 0, 0.0),
                   ("b", 10, 10, 1, 0, 0, 0, 0.0)]


def test_only_a_purchase_at_or_after_the_add_settles_it(spark):
    rows = [("a", "P", "add_to_cart", 3, 5), ("a", "P", "purchase", 3, 5), ("a", "P", "add_to_cart", None, 9),
            ("a", "P", "add_to_cart", 4, 9), ("a", "P", "add_to_cart", 8, 7), ("a", "Q", "add_to_cart", 1, 1),
            ("a", "Q", "purchase", 1, 2), ("b", "Q", "add_to_cart", None, 1), ("b", None, "add_to_cart", 1, 1)]
    got = sorted((r.user_id, r.product_id, (r.last_added_ts - T0).seconds, r.adds, r.price)
                 for r in abandoned_carts(_events(spark, rows)).collect())
    assert got == [("a", "P", 9, 3, 4), ("b", "Q", 1, 1, None)]


def test_retention_counts_users_once_a_day(spark):
    day = 86400
    rows = [("a", None, "x", None, 0), ("a", None, "x", None, 1), ("a", None, "x", None, 2 * day),
            ("b", None, None, None, 5), ("c", None, "x", None, day), (None, None, "x", None, 0)]
    got = sorted((r.cohort_date.day, r.day_number, r.users, r.share)
                 for r in user_retention(_events(spark, rows)).collect())
    assert got == [(1, 0, 2, 1.0), (1, 2, 1, 0.5), (2, 0, 1, 1.0)]
