"""Visitor reports and the order history: worked examples, and the history for any batching."""

import random

import pytest

from tests.oracle import assert_same
from weir.plans import logs, order_history, visits
from weir.session import fresh_dir
from weir.sources.tables import SCHEMAS, load

JOBS = [
    (visits.purchase_funnel_by_area, visits.PURCHASE_FUNNEL_BY_AREA_SQL), (visits.page_conversion_rates, visits.PAGE_CONVERSION_RATES_SQL),
    (visits.products_bought_together, visits.PRODUCTS_BOUGHT_TOGETHER_SQL), (visits.user_retention, visits.USER_RETENTION_SQL),
    (order_history.order_version_history, order_history.ORDER_VERSION_HISTORY_SQL), (logs.host_traffic_report, logs.HOST_TRAFFIC_REPORT_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same(job(spark, base), sql, base) > 0


def actions(spark, rows):
    """A folder with made-up actions (dicts of the columns that matter) and two cities."""
    blank = dict.fromkeys(SCHEMAS["user_actions"].names) | {
        "dt": "2026-03-01", "user_id": 1, "session_id": "s", "city_id": 1, "click_category_id": -1, "click_product_id": -1,
        "order_category_ids": "null", "order_product_ids": "null", "pay_category_ids": "null", "pay_product_ids": "null",
    }
    folder = fresh_dir(spark, "actions")
    spark.createDataFrame([tuple((blank | r).values()) for r in rows], SCHEMAS["user_actions"]).write.parquet(f"{folder}/user_actions.parquet")
    spark.createDataFrame([(1, "X", "north"), (2, "Y", "south")], SCHEMAS["city_info"]).write.parquet(f"{folder}/city_info.parquet")
    return folder


def test_an_order_before_the_first_click_does_not_count(spark):
    order, click, pay = {"order_category_ids": "3"}, {"click_category_id": 3}, {"pay_category_ids": "3"}
    folder = actions(spark, [
        order | {"action_time": "1"}, click | {"action_time": "2"}, pay | {"action_time": "3"},
        click | order | pay | {"action_time": "5", "session_id": "at once"},
        click | {"action_time": "1", "session_id": "two cities"}, order | {"action_time": "2", "session_id": "two cities", "city_id": 2},
        pay | {"action_time": "1", "city_id": 9},
    ])
    assert set(map(tuple, visits.purchase_funnel_by_area(spark, folder).collect())) == {("north", 3, 3, 1, 1), ("south", 1, 0, 0, 0), (None, 1, 0, 0, 0)}


def test_jumps_of_a_long_session_are_found_across_blocks(spark):
    pages = random.Random(1).choices(range(1, 6), k=3000)
    rows = [{"session_id": "long", "action_time": f"{i:05d}", "page_id": p} for i, p in enumerate(pages)]
    rows += [{"session_id": "a", "action_time": str(i), "page_id": p} for i, p in enumerate((1, 2, 3, 2))] * 2
    found = visits.page_conversion_rates(spark, actions(spark, rows)).collect()
    whole = [*zip(pages, pages[1:]), (1, 2), (2, 3), (3, 2)]
    assert {(r.from_page, r.to_page): r.jumps for r in found} == {pair: whole.count(pair) for pair in set(whole)}
    assert sum(r.jumps for r in found) == 3004 - 2


def test_lift_of_three_orders(spark):
    folder = actions(spark, [{"order_product_ids": ids, "action_time": str(i)} for i, ids in enumerate(("1,2", "3,2,1,,x", "3", ""))])
    assert set(map(tuple, visits.products_bought_together(spark, folder).collect())) == {(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)}


def test_history_does_not_depend_on_the_batches(spark, odd):
    records = load(spark, odd, "order_records")
    rows = records.collect()
    random.Random(2).shuffle(rows)
    path = f"{fresh_dir(spark, 'history')}/table"
    third = len(rows) // 3
    batches = [spark.createDataFrame(part, records.schema) for part in (rows[:third], rows[third // 2 : 2 * third], rows[2 * third :])]
    for batch in batches:
        assert order_history.update_history(batch, path) > 0
        assert order_history.update_history(batch, path) == 0  # a repeated batch changes nothing
    assert_same(order_history.read_history(spark, path).drop("part"), order_history.ORDER_VERSION_HISTORY_SQL, odd)
    one = rows[0].asDict() | {"amount": -5}
    assert order_history.update_history(spark.createDataFrame([tuple(one.values())], records.schema), path) == 1
