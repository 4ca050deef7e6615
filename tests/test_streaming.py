"""Tests for streaming jobs with restarts, replayed batches and out-of-order input."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import DAY, HOUR
from eventlake.ingest.landing import LOAD_LOG, REJECTS, batch_metrics
from eventlake.ingest.parsing import landed_rows
from eventlake.plain_sql import load_statement
from eventlake.plans.layers import gold_side_by_side
from eventlake.sources import dataset
from eventlake.sources.topic import BatchLimits, FolderTopic
from eventlake.sources.warehouse import LANDING, Warehouse
from eventlake.streaming import alerts, layers, monitoring, on_time, payments, visits
from eventlake.streaming.load import run_load, start_load
from eventlake.streaming.queries import load_batch_metrics
from tests.comparison import assert_matches_sql, to_multiset, run_sql
from tests.deliveries import run_job_per_batch
from tests.rows import (
    make_payload,
    column,
    event,
    create_df,
    collect_by_key,
    create_messages_df,
    timestamp_at,
)
from tests.side_by_side import submit_selected_checks


def split(df: DataFrame, condition: str) -> list[DataFrame]:
    return [df.filter(condition), df.filter(f"NOT ({condition})")]


def shuffled_events(spark, data_dir: str) -> list[DataFrame]:
    return split(dataset.raw_events(spark, data_dir), "rand(3) < 0.5")


def stored(spec):
    return lambda warehouse: warehouse.read(spec)


# Maps the name of each job's reference SQL to (input batch builder, job, final state reader).
JOBS = {
    "stream_silver_upsert": (
        shuffled_events,
        layers.start_silver_upsert,
        layers.counted_silver,
    ),
    "stream_gold_refresh": (
        shuffled_events,
        layers.start_gold_refresh,
        gold_side_by_side,
    ),
    "stream_user_visits": (
        shuffled_events,
        visits.start_user_visits,
        stored(visits.VISITS),
    ),
    "stream_order_payment_match": (
        shuffled_events,
        payments.start_payment_match,
        payments.order_states,
    ),
    "stream_cancellation_alerts": (
        shuffled_events,
        alerts.start_cancellation_alerts,
        stored(alerts.CANCELLATION_WINDOWS),
    ),
    "stream_on_time_minutes": (
        lambda spark, data_dir: split(
            dataset.raw_events(spark, data_dir), "ingested_at < '2025-03-04'"
        ),
        on_time.publish_on_time_minutes,
        stored(on_time.CLOSED_MINUTES),
    ),
    "stream_late_messages": (
        lambda spark, data_dir: split(
            dataset.topic_messages(spark, data_dir), f"topic_offset < {2**40 + 600_000}"
        ),
        monitoring.start_late_messages,
        stored(monitoring.LATE_MESSAGES),
    ),
    "stream_quality_monitor": (
        lambda spark, data_dir: split(
            dataset.topic_messages(spark, data_dir), "rand(3) < 0.5"
        ),
        monitoring.start_quality_monitor,
        stored(monitoring.MESSAGE_HEALTH),
    ),
}


@pytest.fixture(scope="module")
def restart_checks(request, spark, odd_dir):
    def check_job(name: str) -> None:
        make_batches, job, read_result = JOBS[name]
        warehouse = Warehouse.scratch(spark)
        run_job_per_batch(warehouse, job, make_batches(spark, odd_dir), stops=True)
        assert_matches_sql(read_result(warehouse), odd_dir, load_statement(name))

    yield from submit_selected_checks(request, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batch_replays_and_arrival_order(restart_checks, name):
    restart_checks[name].result()


def test_restarted_load_ingests_or_rejects_each_message_exactly_once(
    spark, warehouse, odd_dir
):
    messages_df = dataset.topic_messages(spark, odd_dir)
    start_small_batch_load = partial(start_load, limits=BatchLimits(rows=80))
    run_job_per_batch(
        warehouse,
        start_small_batch_load,
        split(messages_df, "rand(3) < 0.5"),
        stops=True,
    )
    assert_matches_sql(
        warehouse.read(LANDING), odd_dir, load_statement("stream_load_landing")
    )
    assert_matches_sql(warehouse.read(REJECTS), odd_dir, load_statement("load_rejects"))
    assert (
        warehouse.read(LOAD_LOG)
        .selectExpr("sum(loaded_rows + rejected_rows)")
        .first()[0]
        == messages_df.count()
    )


def test_lake_export_accepts_old_timestamps_and_partitions_by_ingest_date(
    spark, warehouse, odd_dir
):
    run_job_per_batch(
        warehouse, layers.start_lake_export, shuffled_events(spark, odd_dir)
    )
    lake_df = layers.read_streamed_lake(warehouse)
    assert_matches_sql(lake_df, odd_dir, load_statement("stream_lake_export"))
    assert all(
        "/ingest_date=" in path and path.endswith(".zstd.parquet")
        for path in lake_df.inputFiles()
    )


@pytest.mark.parametrize(
    "limits, sizes",
    [
        (BatchLimits(), [9]),
        (BatchLimits(rows=4), [4, 4, 1]),
        (BatchLimits(bytes=1000), [4, 1, 1, 3]),
    ],
)
def test_file_is_split_by_batch_limits_and_resumes_with_same_boundaries(
    spark, warehouse, tmp_path, limits, sizes
):
    topic = FolderTopic(spark, str(tmp_path))
    payloads = [
        make_payload(event_id=f'"{i}"', note=f'"{"x" * 1090}"' if i == 5 else None)
        for i in range(9)
    ]
    topic.send(create_messages_df(spark, payloads).coalesce(1))
    run_load(topic.stream(limits), warehouse, limits, max_batches=2)
    assert warehouse.read(LANDING).count() == sum(sizes[:2])
    run_load(topic.stream(BatchLimits()), warehouse)
    assert collect_by_key(
        batch_metrics(warehouse.read(LOAD_LOG)), "batch_id", "loaded_rows"
    ) == dict(enumerate(sizes))
    assert column(warehouse.read(LANDING), "event_id") == list("012345678")


@pytest.mark.parametrize(
    "count, value",
    [(1100, make_payload(note=f'"{"x" * 100_000}"')), (200_002, "{}")],
    ids=["bytes", "rows"],
)
def test_default_batch_limits_apply_to_oversized_file(spark, tmp_path, count, value):
    messages_df = create_messages_df(spark, [value]).withColumn(
        "topic_offset", F.expr(f"explode(sequence(1L, {count}))")
    )
    messages_df.write.parquet(f"{tmp_path}/topic_messages.parquet")
    metrics_df = load_batch_metrics(spark, str(tmp_path)).selectExpr(
        "loaded_rows + rejected_rows", "message_bytes"
    )
    row_counts, byte_counts = zip(*metrics_df.collect())
    assert (
        (len(row_counts), sum(row_counts)) == (2, count)
        and max(row_counts) <= 200_001
        and max(byte_counts) <= 104_857_600
    )


def test_load_in_follow_mode_picks_up_new_messages(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    query = start_load(
        topic.stream(BatchLimits()), warehouse, BatchLimits(seconds=1), follow=True
    )
    try:
        for expected_count in (1, 2):
            topic.send(create_messages_df(spark, [make_payload(), None]))
            query.processAllAvailable()
            assert (
                warehouse.read(LANDING).count()
                == warehouse.read(REJECTS).count()
                == expected_count
            )
    finally:
        query.stop()


def test_batch_metrics_sum_to_topic_totals(spark, odd_dir):
    metrics_df = load_batch_metrics(spark, odd_dir)
    totals = metrics_df.selectExpr(
        "sum(loaded_rows + rejected_rows)", "sum(message_bytes)"
    ).collect()
    assert totals == run_sql(
        odd_dir, "SELECT count(*), sum(strlen(msg_value)) FROM topic_messages"
    )
    assert column(metrics_df.filter("rows_per_second > 0"), "batch_id") == [0]


def run_job_on_event_batches(warehouse: Warehouse, job, *batches: list[dict]) -> None:
    run_job_per_batch(
        warehouse, job, [create_df(warehouse.spark, rows) for rows in batches]
    )


def test_late_event_merges_two_visits_across_midnight(warehouse):
    midnight = DAY // 2
    gap = visits.INACTIVITY_GAP_SECONDS
    first_time = midnight - gap
    second_time = midnight + gap
    isolated_time = midnight + 2 * gap + 1
    first_batch = [
        event("a", at=first_time),
        event("b", at=second_time),
        event("c", at=isolated_time),
    ]
    run_job_on_event_batches(
        warehouse,
        visits.start_user_visits,
        first_batch,
        [event("bridge", "order_paid", at=midnight), first_batch[1]],
    )
    assert collect_by_key(
        warehouse.read(visits.VISITS),
        "visit_start",
        "visit_end",
        "event_count",
        "paid_event_count",
    ) == {
        timestamp_at(first_time): (timestamp_at(second_time), 3, 1),
        timestamp_at(isolated_time): (timestamp_at(isolated_time), 1, 0),
    }


def test_matches_payment_arriving_before_order_or_on_next_day(warehouse):
    before_midnight = DAY // 2 - 1

    def make_order(order_id: str, at: int = before_midnight) -> dict:
        return event("e", "order_created", at, order_id=order_id)

    def make_payment(order_id: str, delay_seconds: int) -> dict:
        return event(
            "e", "order_paid", before_midnight + delay_seconds, order_id=order_id
        )

    run_job_on_event_batches(
        warehouse,
        payments.start_payment_match,
        [make_payment("early", 5), make_order("in time"), make_order("too late")],
        [make_payment("in time", HOUR), make_payment("too late", HOUR + 1)],
        [make_order("early"), make_order("young", before_midnight + 1)],
    )
    assert collect_by_key(
        payments.order_states(warehouse), "order_id", "match_state"
    ) == {
        "early": "paid",
        "in time": "paid",
        "too late": "overdue",
        "young": "waiting",
    }


def test_closed_minute_is_never_updated(warehouse):
    run_job_on_event_batches(
        warehouse,
        on_time.publish_on_time_minutes,
        [
            event("a"),
            event("fast clock", at=9000, stamped=1),
            event("slow", stamped=31),
        ],
        [event("just in time", at=59, stamped=89), event("closes", at=90)],
        [event("out of order", at=5)],
    )
    assert collect_by_key(
        warehouse.read(on_time.CLOSED_MINUTES), "metric_minute", "page_view_count"
    ) == {timestamp_at(0): 2}
    assert column(warehouse.read(on_time.LATE_EVENTS), "event_id") == [
        "out of order",
        "slow",
    ]


def test_on_time_minutes_are_independent_of_batch_size(spark, sample_dir, tmp_path):
    messages_df = dataset.topic_messages(spark, sample_dir)
    topic = FolderTopic(spark, str(tmp_path))
    results = []
    for partition in range(4):
        messages_df.filter(F.col("topic_partition") == partition).write.parquet(
            topic.path, mode="append"
        )
    for limits, expected_batch_count in ((BatchLimits(), 1), (BatchLimits(rows=1), 4)):
        warehouse = Warehouse.scratch(spark)
        on_time.publish_on_time_minutes(landed_rows(topic.stream(limits)), warehouse)
        assert (
            warehouse.table(on_time.LATE_EVENTS).state().appends == expected_batch_count
        )
        results.append(
            [
                to_multiset(warehouse.read(spec))
                for spec in (on_time.CLOSED_MINUTES, on_time.LATE_EVENTS)
            ]
        )
    assert results[0] == results[1] and all(results[0])


@pytest.mark.parametrize(
    "module, job, step, key",
    [
        (visits, visits.start_user_visits, "add_to_visits", "user_id"),
        (payments, payments.start_payment_match, "match_payments", "order_id"),
    ],
)
def test_batch_recomputes_only_affected_keys(
    warehouse, monkeypatch, module, job, step, key
):
    original_step = getattr(module, step)
    recomputed_keys = []

    def spy_step(*dfs: DataFrame) -> DataFrame:
        recomputed_keys.append({value for df in dfs for value in column(df, key)})
        return original_step(*dfs)

    monkeypatch.setattr(module, step, spy_step)
    order_events = [
        event(key_value, event_type, **{key: key_value})
        for key_value in "abc"
        for event_type in ("order_created", "order_paid")
    ]
    run_job_on_event_batches(
        warehouse, job, order_events, [event("later", "order_paid", at=5, **{key: "b"})]
    )
    assert recomputed_keys == [{"a", "b", "c"}, {"b"}]
