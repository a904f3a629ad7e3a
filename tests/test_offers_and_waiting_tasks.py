"""Product funnel, recommendations, purchase forecast and the run of waiting tasks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import builders as b
import pytest
from compare import normalize
from pyspark.ml.classification import LogisticRegressionModel

from clicklens.operators import forecast, recommendations
from clicklens.operators.actions import normalize_actions
from clicklens.operators.shoppers import product_funnel
from clicklens.plans import jobs
from clicklens.plans.inputs import ShopData
from clicklens.schemas import PRODUCTS
from clicklens.sinks.tables import table_location

AS_OF = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


def _products(spark, names):
    return spark.createDataFrame([(k, name, None) for k, name in names.items()], PRODUCTS)


def test_funnel_needs_each_step_later_than_the_one_before(spark):
    # Made-up log. Each user touches product 7: kinds and seconds, in log order.
    users = {
        1: [("click", 1), ("order", 2), ("pay", 3)],
        2: [("click", 5), ("order", 5), ("pay", 6)],  # the same second is not later
        3: [("order", 1), ("click", 2), ("pay", 3)],  # ordered before the click only
        4: [("click", 1), ("pay", 2), ("order", 3)],
        5: [("order", 1), ("click", 2), ("order", 4), ("pay", 4), ("click", 9), ("pay", 5)],
        6: [("pay", 1)],
    }
    column = {"click": "click_product_id", "order": "order_product_ids", "pay": "pay_product_ids"}
    log = [
        {"session_id": f"{user}-{second}", "user_id": user, "action_time": f"2025-03-01 00:00:0{second}",
         column[kind]: 7 if kind == "click" else "7,7,x"}
        for user, touches in users.items() for kind, second in touches
    ]
    log.append({"session_id": "other", "user_id": 1, "action_time": "2025-03-01 00:00:00", "click_product_id": 8})
    actions = normalize_actions(b.actions(spark, log + log))
    rows = product_funnel(actions, _products(spark, {7: "tea"})).collect()
    assert sorted(tuple(r) for r in rows) == [(7, "tea", 5, 3, 2), (8, None, 1, 0, 0)]


def _best_by_comparing_users(bought: dict[int, set[int]], k: int) -> set[tuple]:
    buyers = Counter(p for products in bought.values() for p in products)
    best = set()
    for user, own in bought.items():
        strength = Counter()
        for other in bought.values():
            for product in other - own:
                strength[product] += len(own & other)
        scored = sorted((-s * s / buyers[p], p) for p, s in strength.items() if s)
        best |= {(user, rank + 1, p, strength[p], -score) for rank, (score, p) in enumerate(scored[:k])}
    return best


@pytest.mark.parametrize("slice_rows", [1000, 3])
def test_recommendations_equal_a_comparison_of_all_users(spark, monkeypatch, slice_rows):
    # Made-up purchases: many equal baskets, one user who bought nearly everything, one product nearly everybody bought.
    monkeypatch.setattr(recommendations, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    bought = {u: {rng.randrange(30) for _ in range(rng.choice([1, 1, 2, 5]))} | ({0} if u % 3 else set()) for u in range(60)}
    bought |= {100: set(range(1, 29)), 101: {77}, 102: {0}}
    log = [
        {"session_id": "s", "user_id": u, "action_time": "2025-03-01 00:00:00", "pay_product_ids": str(p)}
        for u, products in bought.items() for p in products
    ]
    log.append({"session_id": "s", "user_id": 103, "action_time": "2025-03-01 00:00:00", "click_product_id": 1})
    actions = normalize_actions(b.actions(spark, log + log[:9]))
    rows = recommendations.product_recommendations(actions, _products(spark, {1: "tea"}), k=5).collect()
    assert {(r.user_id, r.rank, r.product_id, r.strength, r.score) for r in rows} == _best_by_comparing_users(bought, 5)
    assert len(rows) == len({(r.user_id, r.rank) for r in rows})
    assert all((r.product_name == "tea") == (r.product_id == 1) for r in rows)


def test_large_baskets_and_ranges_of_products_change_no_recommendation(spark, monkeypatch):
    # Made-up purchases: some baskets count as large, and the pairs of products are cut into several ranges.
    monkeypatch.setattr(recommendations, "LARGE_BASKET", 4)
    monkeypatch.setattr(recommendations, "PAIRS_AT_ONCE", 100)
    rng = random.Random(4)
    bought = {u: {rng.randrange(25) for _ in range(rng.choice([1, 2, 3, 9]))} for u in range(50)} | {90: {3, 4, 5, 6, 7}, 91: {3, 4, 5, 6, 7}}
    log = [
        {"session_id": "s", "user_id": u, "action_time": "2025-03-01 00:00:00", "pay_product_ids": ",".join(map(str, products))}
        for u, products in bought.items()
    ]
    rows = recommendations.product_recommendations(normalize_actions(b.actions(spark, log)), _products(spark, {1: "tea"}), k=5).collect()
    assert {(r.user_id, r.rank, r.product_id, r.strength, r.score) for r in rows} == _best_by_comparing_users(bought, 5)


def test_forecast_tells_payers_apart_and_its_model_is_stored(spark, data_root, scratch):
    root = f"{scratch}/forecast"
    rows = jobs.purchase_forecast_job(spark, f"{data_root}/sf0.1", AS_OF, out_root=root).collect()
    payers = [r.probability for r in rows if r.paid]
    others = [r.probability for r in rows if not r.paid]
    wins = sum((p > q) + (p == q) / 2 for p in payers for q in others)
    assert wins / (len(payers) * len(others)) > 0.58
    assert abs(sum(payers + others) / len(rows) - len(payers) / len(rows)) < 0.03
    model = LogisticRegressionModel.load(table_location(root, jobs.PURCHASE_MODEL))
    again = forecast.forecast(model, ShopData(spark, f"{data_root}/sf0.1").actions(), AS_OF).collect()
    assert {tuple(r) for r in again} == {(r.user_id, r.probability) for r in rows}


def test_later_actions_change_no_forecast(spark, small_dir):
    actions = ShopData(spark, small_dir).actions()
    known = actions.where("action_time < '2025-03-24'")
    forecasts = [forecast.forecast(forecast.learn(log, AS_OF), log, AS_OF).collect() for log in (actions, known)]
    assert normalize(forecasts[0]) == normalize(forecasts[1]) and forecasts[0]


def test_short_logs_have_a_forecast(spark):
    # Made-up log: one user, seen a day before the forecast, and one seen after it.
    log = [{"session_id": "s", "user_id": u, "action_time": t} for u, t in [(1, "2025-03-23 10:00:00"), (2, "2025-03-24 00:00:00")]]
    actions = normalize_actions(b.actions(spark, log))
    rows = forecast.forecast(forecast.learn(actions, AS_OF), actions, AS_OF).collect()
    assert [tuple(r) for r in rows] == [(1, 0.5)]


def _with_one_task(spark, small_dir, scratch):
    log = spark.read.parquet(f"{small_dir}/user_visit_action.parquet").limit(10)
    one = [{"task_id": 1, "task_status": "created", "task_param": "{}"}]
    return b.write_tables(spark, f"{scratch}/one-task", user_visit_action=log, analysis_task=b.tasks(spark, one))
