"""Tests for timestamp arithmetic and business metrics."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import example, given
from hypothesis import strategies as st

from eventlake.functions.measures import cancellation_rate
from eventlake.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    floor_to,
    from_wire_time,
    plus_seconds,
    to_wire_time,
)
from eventlake.runtime import create_small_df

TIMESTAMPS = st.lists(
    st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)), min_size=20, max_size=50
)
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 59, 59),
    datetime(2025, 3, 9, 2, 30, 15),
    datetime(2025, 11, 2, 1, 30, 15),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]


@given(times=TIMESTAMPS)
@example(times=EDGE_CASE_TIMESTAMPS)
def test_timestamp_arithmetic_is_independent_of_session_time_zone(spark, times):
    df = create_small_df(spark, zip(times), "time timestamp_ntz")
    floored_cols = [floor_to("time", period) for period in (MINUTE, HOUR, DAY, WEEK)]
    for time, shifted, minute, hour, day, week in df.select(
        "time", plus_seconds("time", HOUR), *floored_cols
    ).collect():
        assert shifted == time + timedelta(hours=1)
        assert minute == time.replace(second=0, microsecond=0)
        assert hour == minute.replace(minute=0)
        assert day == hour.replace(hour=0)
        assert week == day - timedelta(days=day.weekday())


@given(times=TIMESTAMPS)
@example(times=EDGE_CASE_TIMESTAMPS)
def test_timestamps_round_trip_as_whole_utc_seconds(spark, times):
    df = create_small_df(spark, zip(times), "time timestamp_ntz")
    wire_time_col = to_wire_time("time")
    for time, serialized, parsed in df.select(
        "time", wire_time_col, from_wire_time(wire_time_col)
    ).collect():
        assert parsed == time.replace(microsecond=0)
        assert serialized == f"{parsed.isoformat()}Z"


def test_cancellation_rate_is_truncated_and_may_exceed_one(spark):
    expected = {
        (14, 27): "1.92857142",
        (16, 16): "1",
        (3, 2): "0.66666666",
        (0, 5): "0",
        (5, 0): "0",
        (10**12, 10**12 - 1): "0.99999999",
    }
    counts_df = create_small_df(
        spark, expected, "created_order_count bigint, cancelled_order_count bigint"
    )
    rates = {
        row[:2]: row[2] for row in counts_df.select("*", cancellation_rate()).collect()
    }
    assert rates == {pair: Decimal(rate) for pair, rate in expected.items()}
