"""Session dumps, products, text, output tables and the ad-click stream."""

from __future__ import annotations

import datetime as dt
import os

import builders as b
import pytest
from pyspark.sql import functions as F
from clicklens.operators.products import product_status
from clicklens.operators.text import word_count
from clicklens.plans import jobs
from clicklens.sinks.tables import export_csv_lines, read_csv_lines, read_task_rows, replace_task_rows
from clicklens.sources.packed import parse_packed_sessions
from clicklens.sources.tables import text_lines
from clicklens.streaming import ad_clicks


def test_packed_reader_takes_first_valid_field(spark):
    lines = spark.createDataFrame(
        [
            ("(s1,sessionid=s1|searchKeywords=a,,b|clickCategoryIds=7,x,12|visitLength=95|stepLength=4|startTime=2024-01-01 09:00:05|age=|age=30|professional=p=q|city=c==|sex=male)",),
            ("# (s2,sessionid=s2)",),
            ("",),
            ("(s3,sessionid=s3|visitLength=1.5|startTime=2024-02-30 00:00:00)",),
        ],
        "value string",
    )
    rows = {r.line_id: r for r in parse_packed_sessions(lines).collect()}
    assert set(rows) == {"s1", "s3"}
    s1 = rows["s1"]
    assert s1.search_keywords == ["a", "b"] and s1.click_category_ids == [7, 12]
    assert (s1.visit_length, s1.step_length, s1.age) == (95, 4, 30)
    assert s1.start_time == dt.datetime(2024, 1, 1, 9, 0, 5)
    assert s1.professional is None and s1.city == "c" and s1.sex == "male"
    assert rows["s3"].visit_length is None and rows["s3"].start_time is None


def test_product_status_only_takes_integer_under_exact_key(spark):
    df = spark.createDataFrame(
        [(1, '{"product_status": 1}'), (2, '{"product_status": "1"}'), (3, '{"PRODUCT_STATUS": 1}'),
         (4, '{"product_status": 1'), (5, "{}"), (6, '{"product_status": null}'), (7, None),
         (8, '{"product_status": 0, "color": "teal", "tags": ["a"]}'), (9, '{"product_status": 1.5}'),
         (10, '{"product_status": 1} tail'), (11, "{'product_status': 1}"),
         (12, '{"product_status": 1} x}'), (13, '{"product_status": 1} {"a":2}'), (14, '{"product_status": 1}\n')],
        "product_id long, extend_info string",
    )
    got = {r.product_id: r.product_status for r in product_status(df).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: 0, 9: None, 10: None, 11: None, 12: None, 13: None, 14: 1}


def test_lines_and_words(spark):
    docs = spark.createDataFrame(
        [(1, "a  b \nb\tc\r\n\nWord word "), (2, "x\n"), (3, ""), (4, None), (5, "\n")], "doc_id long, text string"
    )
    lines = {(r.doc_id, r.line_no): r.line for r in text_lines(docs).collect()}
    assert lines == {(1, 1): "a  b ", (1, 2): "b\tc\r", (1, 3): "", (1, 4): "Word word ", (2, 1): "x", (5, 1): ""}
    counts = {r.word: r["count"] for r in word_count(docs).collect()}
    assert counts == {"a": 1, "b": 1, "b\tc\r": 1, "Word": 1, "word": 1, "x": 1}


def test_task_rows_are_replaced_per_task(spark, scratch):
    root = f"{scratch}/sink-test"
    schema_df = spark.createDataFrame([(1, "a")], "task_id long, v string")
    replace_task_rows(spark.createDataFrame([(1, "a"), (1, "b")], "task_id long, v string"), root, "t", 1)
    replace_task_rows(spark.createDataFrame([(2, "z")], "task_id long, v string"), root, "t", 2)
    replace_task_rows(spark.createDataFrame([(1, "c")], "task_id long, v string"), root, "t", 1)
    rows = sorted(tuple(r) for r in read_task_rows(spark, root, "t", schema_df.schema).collect())
    assert rows == [(1, "c"), (2, "z")]
    replace_task_rows(schema_df.where(F.lit(False)), root, "t", 1)
    rows = sorted(tuple(r) for r in read_task_rows(spark, root, "t", schema_df.schema).collect())
    assert rows == [(2, "z")]
    assert dict(read_task_rows(spark, root, "t", schema_df.schema).dtypes)["task_id"] == "bigint"


def test_csv_export_quotes_and_keeps_text(spark, scratch):
    # Made-up rows with a comma, a quote, surrounding spaces and a null.
    df = spark.createDataFrame([(1, "a,b", ' say "hi" ', None), (2, "plain", "São", 7)], "id long, x string, y string, z long")
    path = f"{scratch}/csv-export"
    export_csv_lines(df, path, header=True)
    lines = sorted(r.line for r in read_csv_lines(spark, path, df.columns).collect())
    assert lines == ['1,"a,b"," say ""hi"" ",', "2,plain,São,7"]
    first_lines = [open(os.path.join(path, f), encoding="utf-8").readline().rstrip("\n")
                   for f in os.listdir(path) if f.endswith(".csv")]
    assert first_lines and all(line == "id,x,y,z" for line in first_lines)


def test_records_with_newlines_come_back_whole(spark, scratch):
    # Made-up rows with line ends, quotes and a header-like value inside fields.
    rows = [(1, "a\nb", 'x "y"\n\nz,'), (2, "c\r\nd", "id,x"), (3, "\\", None), (4, None, ""), (5, "\n", " ")]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    wanted = ['1,"a\nb","x ""y""\n\nz,"', '2,"c\r\nd","id,x"', "3,\\,", "4,,", '5,"\n", ']
    for header in (True, False):
        path = f"{scratch}/csv-newlines-{header}"
        export_csv_lines(df, path, header=header)
        assert sorted(r.line for r in read_csv_lines(spark, path, df.columns, header).collect()) == wanted


def test_a_failed_rerun_keeps_the_earlier_rows(spark, scratch):
    root = f"{scratch}/sink-failure"
    good = spark.createDataFrame([(1, "a"), (1, "b")], "task_id long, v string")
    replace_task_rows(good, root, "t", 1)
    bad = good.withColumn("v", F.when(F.col("v") == "b", F.raise_error(F.lit("made to fail"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made to fail"):
        replace_task_rows(bad, root, "t", 1)
    assert sorted(tuple(r) for r in read_task_rows(spark, root, "t", good.schema).collect()) == [(1, "a"), (1, "b")]


def test_jobs_fail_on_unknown_or_invalid_tasks(spark, small_dir, scratch):
    with pytest.raises(jobs.TaskError):
        jobs.session_aggregate_job(spark, small_dir, 987654321, f"{scratch}/jobs")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_task_reports_equal_single_task_reports(spark, request, folder):
    from clicklens.plans.inputs import ShopData
    from clicklens.plans.reports import all_task_session_reports, task_session_report

    data = ShopData(spark, request.getfixturevalue(folder))
    reports, rejected = all_task_session_reports(data)
    many = {r.task_id: r for r in reports.collect()}
    bad = {r.task_id for r in rejected.collect()}
    session_tasks = [r.task_id for r in data.tasks().where("task_type = 'session'").collect()]
    assert set(many) | bad == set(session_tasks)
    for tid in many:
        one = task_session_report(data, data.require_criteria(tid)).collect()[0]
        assert one == many[tid]


def _messages(spark):
    base = int(dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    t0 = dt.datetime(2025, 3, 1, 10, 0, 5)
    rows = []
    for i in range(30):
        ingest = t0 + dt.timedelta(minutes=4 * i)
        value = f"{base + i * 240000} Arveth Dunsay {100 + i % 3} {i % 2}"
        rows.append((i % 2, i, ingest, value))
    rows.append((0, 0, t0, rows[0][3]))  # a redelivered copy of offset 0
    # Made-up malformed messages: extra field, doubled space, tab, bad id, empty.
    bad = ["1 a b 2 3 4", "1 a  b 2 3", "1\ta b 2 3", "1 a b 2 x", ""]
    for j, v in enumerate(bad):
        rows.append((5, 100 + j, t0, v))
    return b.click_messages(spark, rows)


def test_click_parsing_drops_copies_and_sets_malformed_aside(spark):
    msgs = _messages(spark)
    assert ad_clicks.distinct_clicks(msgs).count() == 30
    assert ad_clicks.malformed_messages(msgs).count() == 5


def test_stream_counts_every_message_once_in_any_batches(spark, scratch, small_dir):
    """Shuffled part files, read one per batch with stops in between, give the same
    clicks, counts and malformed messages as the whole log at once."""
    log = spark.read.parquet(f"{small_dir}/ad_click_log.parquet")
    data = f"{scratch}/shuffled"
    root = f"{scratch}/shuffled-tables"
    parts = log.orderBy(F.xxhash64("msg_offset", "ingest_time", F.rand(3))).randomSplit([1.0] * 4, 5)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{data}/ad_click_log.parquet")
        counts = ad_clicks.run_click_counts(spark, ad_clicks.read_click_stream(spark, data, 1), root)
    distinct = ad_clicks.distinct_clicks(log)
    key = ["kafka_partition", "msg_offset"]
    assert sorted(map(tuple, ad_clicks.current_clicks(spark, root).select(key).collect())) == sorted(map(tuple, distinct.select(key).collect()))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, ad_clicks.hourly_click_counts(distinct).collect()))
    assert ad_clicks.quarantined_messages(spark, root).count() == ad_clicks.malformed_messages(log).count() > 0
    whole = ad_clicks.run_click_parsing(spark, ad_clicks.read_click_stream(spark, small_dir), f"{scratch}/whole-tables")
    assert whole.count() == distinct.count()


def test_replayed_batch_changes_nothing(spark, scratch):
    root = f"{scratch}/replayed"
    write = ad_clicks._batch_writer(root, ad_clicks.hourly_click_counts)
    msgs = _messages(spark)
    for batch_id in (0, 0, 1, 0):
        write(msgs, batch_id)
    assert ad_clicks.current_clicks(spark, root).count() == 30
    assert ad_clicks.current_counts(spark, root).agg(F.sum("clicks")).first()[0] == 30


def test_times_that_no_timestamp_holds_are_set_aside_and_the_stream_goes_on(spark, scratch):
    # Made-up messages with impossible times between two usable ones.
    noon = dt.datetime(2025, 3, 1, 12)
    times = [1_740_830_400_000, 2**63 - 1, -(2**63), 253_402_300_800_000, 2**70, 253_402_300_799_999]
    folder, root = f"{scratch}/times-in", f"{scratch}/times-out"
    for k, ms in enumerate(times):
        b.click_messages(spark, [(0, k, noon, f"{ms} North Aby 1 2")]).coalesce(1).write.mode("append").parquet(folder)
    clicks = ad_clicks.run_click_parsing(spark, ad_clicks.read_click_folder(spark, folder, 1), root)
    assert sorted(r.msg_offset for r in clicks.select("msg_offset").collect()) == [0, 5]
    assert sorted(r.msg_offset for r in ad_clicks.quarantined_messages(spark, root).collect()) == [1, 2, 3, 4]


def test_unique_user_estimates_stay_within_bounds(spark):
    import random

    rng = random.Random(5)
    base = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for i in range(20000):
        ad = rng.choice([1, 2, 3, 17, 17, 17])
        user = rng.randrange(0, 5000 if ad == 17 else 300)
        rows.append((i % 4, i, dt.datetime(2025, 3, 1), f"{base + rng.randrange(0, 7200000)} P C {user} {ad}"))
    msgs = b.click_messages(spark, rows)
    clicks = ad_clicks.distinct_clicks(msgs)
    est = {(r.window_start, r.ad_id): (r.clicks, r.users) for r in ad_clicks.unique_users_per_ad(clicks).collect()}
    exact = {
        (r.w.start, r.ad_id): r.n
        for r in clicks.groupBy(F.window("event_time", "1 hour").alias("w"), "ad_id")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    close = 0
    for key, n in exact.items():
        users = est[key][1]
        assert abs(users - n) <= max(0.10 * n, 2)
        close += abs(users - n) <= max(0.05 * n, 1)
    assert close >= 0.95 * len(exact)


def test_packed_round_trip_over_real_profiles(spark, small_dir):
    from clicklens.plans import queries

    written = queries.write_packed_sessions(spark, small_dir)
    lines = written.select("value")
    back = {r.line_id: r for r in parse_packed_sessions(lines).collect()}
    profiles = queries.session_profiles(spark, small_dir).collect()
    assert written.count() == len(profiles) == len(back)

    def readable(text):
        return text not in (None, "") and "|" not in text and "=" not in text

    for p in profiles:
        r = back[p.session_id]
        assert r.session_id == p.session_id
        assert (r.visit_length, r.step_length, r.start_time) == (p.visit_length, p.step_length, p.start_time)
        assert r.click_category_ids == (p.click_category_ids or None)
        if all(readable(k) and "," not in k for k in p.search_keywords):
            assert r.search_keywords == (p.search_keywords or None)
        for field in ("professional", "city", "sex"):
            value = getattr(p, field)
            if readable(value):
                assert getattr(r, field) == value
            elif value in (None, ""):
                assert getattr(r, field) is None
        assert r.age == p.age


def _late_bounds(rows, window_starts):
    """Per key: (non-late clicks, all clicks) by the lateness rule: a click is
    late when its event time is more than 10 minutes before the largest event
    time among clicks ingested strictly earlier."""
    lo: dict = {}
    hi: dict = {}
    for p, o, ingest, value in rows:
        ms, prov, city, _, ad = value.split(" ")
        event = dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).replace(tzinfo=None)
        earlier = [
            dt.datetime.fromtimestamp(int(v.split(" ")[0]) / 1000, dt.timezone.utc).replace(tzinfo=None)
            for _, _, i2, v in rows
            if i2 < ingest
        ]
        late = bool(earlier) and event < max(earlier) - dt.timedelta(minutes=10)
        for start in window_starts(event):
            key = (start, prov, city, int(ad))
            hi[key] = hi.get(key, 0) + 1
            lo[key] = lo.get(key, 0) + (0 if late else 1)
    return lo, hi


@pytest.mark.parametrize("sliding", [False, True])
def test_streamed_counts_stay_within_lateness_bounds(spark, scratch, sliding):
    t0 = dt.datetime(2025, 3, 1, 10, 0, 0)

    def ms(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = []
    for i in range(40):
        ingest = t0 + dt.timedelta(minutes=3 * i)
        event = ingest - dt.timedelta(seconds=5)
        if i in (20, 33):
            event = ingest - dt.timedelta(hours=2)  # delivered two hours late
        rows.append((i % 3, i, ingest, f"{ms(event)} P{i % 2} C{i % 2} {100 + i} {i % 4}"))
    msgs = b.click_messages(spark, rows)
    tag = "sliding" if sliding else "tumbling"
    inbox = f"{scratch}/late-{tag}"
    where = f"{scratch}/late-{tag}-tables"
    ordered = sorted(rows, key=lambda r: r[2])
    for i in range(0, len(ordered), 8):
        b.click_messages(spark, ordered[i:i + 8]).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/f{i:03d}")
    stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/*")
    result = ad_clicks.run_click_counts(spark, stream, where, sliding=sliding)

    def tumbling(e):
        return [e.replace(minute=0, second=0, microsecond=0)]

    def sliding_starts(e):
        base = e.replace(minute=(e.minute // 10) * 10, second=0, microsecond=0)
        return [base - dt.timedelta(minutes=10 * k) for k in range(6)]

    lo, hi = _late_bounds(rows, sliding_starts if sliding else tumbling)
    got = {(r.window_start, r.province, r.city, r.ad_id): r.clicks for r in result.collect()}
    assert set(got) <= set(hi)
    for key, n in hi.items():
        if lo[key] > 0:
            assert key in got
        if key in got:
            assert lo[key] <= got[key] <= n, key
