"""Clicks before payments, visits, rolling percentiles and the click cube against
plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import re
import math
import random
from collections import defaultdict

import builders as b
import pytest
from compare import normalize
from pyspark.sql import functions as F

from clicklens.operators.attribution import last_ad_before_purchase
from clicklens.operators.durations import duration_percentiles, duration_summaries
from clicklens.plans import queries
from clicklens.plans.inputs import ShopData
from clicklens.streaming import ad_clicks, conversions
from clicklens.streaming.visits import run_visits

START = dt.datetime(2025, 3, 1)
DAY = dt.timedelta(days=1)


def _click(offset, seconds, user, ad, ingest=None):
    """A made-up click message: (partition, offset, ingest time, value)."""
    ms = int((START + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (0, offset, START + dt.timedelta(seconds=seconds if ingest is None else ingest), f"{ms} North Aby {user} {ad}")


def _payment(seconds, user, session="s"):
    time = START + dt.timedelta(seconds=seconds)
    return {"session_id": session, "user_id": user, "action_time": str(time), "pay_category_ids": "1", "pay_product_ids": "2"}


def _credited(payments, clicks):
    rows = []
    for p in payments:
        earlier = [(c.event_time, -c.ad_id) for c in clicks if c.user_id == p.user_id and c.event_time < p.action_time]
        time, ad = max(earlier, default=(None, None))
        rows.append((p.user_id, p.session_id, p.action_time, ad and -ad, time))
    return rows


@pytest.mark.parametrize("slice_seconds", [7, 3600, 10**7])
def test_payments_are_credited_to_the_last_earlier_click(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    messages = b.click_messages(spark, [_click(k, rng.randrange(0, 90), rng.randrange(3), rng.randrange(1, 5)) for k in range(60)])
    log = b.actions(spark, [_payment(rng.randrange(0, 100), rng.randrange(4), f"s{k}") for k in range(50)] + [_payment(0, 1), _payment(0, 1)])
    from clicklens.operators.actions import normalize_actions, pay_actions

    payments, clicks = pay_actions(normalize_actions(log)), ad_clicks.parse_clicks(messages)
    got = last_ad_before_purchase(payments, clicks, slice_seconds)
    assert normalize(got.collect()) == normalize(_credited(payments.collect(), clicks.collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_credited_payments_of_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payments = queries.pay_actions(spark, data_dir).collect()
    by_user = defaultdict(list)
    for c in ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)).collect():
        by_user[c.user_id].append(c)
    expected = [r for p in payments for r in _credited([p], by_user[p.user_id])]
    assert normalize(queries.last_ad_before_purchase(spark, data_dir).collect()) == normalize(expected)


def _followed(clicks, pay_times):
    """(offset, first payment within a day after the click) for clicks that have one."""
    found = {}
    for c in clicks:
        after = [t for t in pay_times[c.user_id] if c.event_time < t <= c.event_time + DAY]
        if after:
            found[c.kafka_partition, c.msg_offset] = (c.user_id, c.ad_id, c.event_time, min(after))
    return found


def _as_found(rows):
    return {(r.kafka_partition, r.msg_offset): (r.user_id, r.ad_id, r.click_time, r.pay_time) for r in rows}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_conversions_of_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pay_times = defaultdict(set)
    for p in queries.pay_actions(spark, data_dir).collect():
        pay_times[p.user_id].add(p.action_time)
    clicks = ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)).collect()
    rows = queries.orders_after_ad_click(spark, data_dir).collect()
    assert _as_found(rows) == _followed(clicks, pay_times) and len(rows) == len(_as_found(rows))


def test_conversions_survive_stops_and_forget_what_cannot_match(spark, scratch):
    # Made-up clicks and payments over eight days, one file of each a day, with copies and late clicks.
    rng, hour = random.Random(2), 3600
    data, root, clicks, pays = f"{scratch}/conversions-in", f"{scratch}/conversions-out", [], []
    for day in range(8):
        own = [_click(1000 * day + k, hour * (24 * day + rng.randrange(24)) + rng.randrange(60), rng.randrange(4), k, hour * (24 * day + 24)) for k in range(12)]
        own += [clicks[-1]] if clicks else []
        if day == 6:
            own.append(_click(9999, 0, 1, 1, hour * 24 * 7))  # six days late
        paid = [_payment(hour * (24 * day + rng.randrange(24)) + 30, rng.randrange(4)) for _ in range(5)]
        b.click_messages(spark, own).coalesce(1).write.mode("append").parquet(f"{data}/ad_click_log.parquet")
        b.actions(spark, paid).coalesce(1).write.mode("append").parquet(f"{data}/user_visit_action.parquet")
        clicks, pays = clicks + own, pays + paid
        for _ in range(1 + day % 2):
            streams = ad_clicks.read_click_stream(spark, data), conversions.read_payment_stream(spark, data)
            found = conversions.run_conversions(spark, *streams, root)
    pay_times = defaultdict(set)
    for p in pays:
        pay_times[p["user_id"]].add(dt.datetime.fromisoformat(p["action_time"]))
    known = ad_clicks.distinct_clicks(b.click_messages(spark, clicks)).collect()
    wanted = _followed(known, pay_times)
    wanted.pop((0, 9999), None)
    got = _as_found(found.collect())
    got.pop((0, 9999), None)
    assert got == wanted and len(wanted) > 20
    left = spark.read.schema(conversions._OPEN).parquet(f"{root}/open/turn=1")
    oldest = left.agg(F.min(F.coalesce("event_time", "action_time"))).first()[0]
    assert oldest >= START + 5 * DAY


def _visits(actions):
    times = defaultdict(list)
    for a in actions:
        times[a.user_id].append((a.action_time, a.session_id))
    rows = []
    for user, own in times.items():
        visit = []
        for t, s in [*sorted(own), (None, None)]:
            if visit and (t is None or t - visit[-1][0] >= dt.timedelta(minutes=30)):
                rows.append((user, visit[0][0], visit[-1][0], len(visit), len({s for _, s in visit})))
                visit = []
            visit.append((t, s))
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_visits_of_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert normalize(queries.visits_by_gap(spark, data_dir).collect()) == normalize(_visits(ShopData(spark, data_dir).actions().collect()))


def test_late_actions_join_the_visits_that_they_connect(spark, scratch):
    def action(minutes, session, seconds=0):
        return {"session_id": session, "user_id": 1, "action_time": str(START + dt.timedelta(minutes=minutes, seconds=seconds))}

    folder, root = f"{scratch}/visits-in", f"{scratch}/visits-out"
    portions = [[action(0, "a"), action(50, "b"), action(80, "b")], [action(29, "c", 59)], [action(79, "b", 59), action(200, "a")]]
    wanted = [[(0, 1, 1), (50, 1, 1), (80, 1, 1)], [(0, 3, 3), (80, 1, 1)], [(0, 5, 3), (200, 1, 1)]]
    for portion, visits in zip(portions, wanted):
        b.actions(spark, portion).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):
            log = spark.readStream.schema(b.ACTION_LOG).parquet(folder)
            got = run_visits(spark, log, root).collect()
            assert sorted((int((r.visit_start - START).total_seconds() // 60), r.actions, r.sessions) for r in got) == visits


def test_rolling_percentiles_stay_within_a_hundredth_of_the_ranks(spark, small_dir):
    rng = random.Random(3)
    rows = [(START + rng.choice([0, 0, 0, 1, 2, 5, 11]) * DAY, int(rng.expovariate(1 / 300))) for _ in range(9000)]
    made_up = spark.createDataFrame(rows, "start_time timestamp, visit_length bigint")
    for profiles, days in ((made_up, 7), (made_up, 2), (queries.session_profiles(spark, small_dir), 7)):
        by_day = defaultdict(list)
        for r in profiles.select("start_time", "visit_length").collect():
            by_day[r.start_time.date()].append(r.visit_length)
        summaries = duration_summaries(profiles)
        assert summaries.groupBy("day").count().agg(F.max("count")).first()[0] <= 200
        ranges = spark.createDataFrame([(d, d - (days - 1) * DAY, d) for d in by_day], "day date, first_day date, last_day date")
        found = {r.day: r for r in duration_percentiles(summaries, ranges).collect()}
        assert set(found) == set(by_day)
        for day, row in found.items():
            values = sorted(v for d, own in by_day.items() if day - days * DAY < d <= day for v in own)
            assert row.session_count == len(values)
            for q, value in ((50, row.visit_length_p50), (90, row.visit_length_p90), (99, row.visit_length_p99)):
                place, slack = -(-q * len(values) // 100), math.ceil(len(values) / 100)
                assert value in values[max(0, place - 1 - slack) : place + slack]
    assert queries.rolling_session_report(spark, small_dir).count() == len(by_day)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_click_cube_equals_a_count_per_grouping(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for c in ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)).collect():
        key = (c.event_time.date(), c.province, c.city, c.ad_id)
        for kept in itertools.product((True, False), repeat=4):
            groups[tuple(v if k else None for v, k in zip(key, kept))].append(c.user_id)
    expected = [(*key, len(users), len(set(users))) for key, users in groups.items()]
    cube = queries.click_volume_cube(spark, data_dir)
    assert normalize(cube.collect()) == normalize(expected)
    assert ad_clicks.click_cube(ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)).limit(0)).count() == 0


def test_more_clicks_give_the_cube_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ad_clicks, "CUBE_ROWS", 100)
    clicks = ad_clicks.distinct_clicks(ad_clicks.click_log(spark, small_dir))
    plan = ad_clicks.click_cube(clicks)._jdf.queryExecution().optimizedPlan().toString()
    assert int(re.search(r"RepartitionByExpression \[.*\], (\d+)", plan)[1]) > clicks.count() / 200
