"""Property tests on small generated inputs: blocked running totals equal a
plain running sum for every block size, and per-id candidates give the same
latest message however the rows are split."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.operators import totals

ROWS = st.lists(
    st.tuples(
        st.integers(0, 2),  # partition
        st.integers(0, 40),  # seq
        st.sampled_from(["a", "b", "a "]),  # key; "a " differs from "a"
        st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(1, 50))
def test_blocked_running_totals_equal_plain_running_sum(spark, rows, block):
    df = spark.createDataFrame(rows, "partition int, seq long, k string, v decimal(28,6)")
    got = {
        (r.partition, r.seq): r.total
        for r in totals.running_totals(df, ["k"], {"v": "total"}, block_offsets=block).collect()
    }
    expected = {}
    running = {}
    for p, s, k, v in sorted(rows, key=lambda r: (r[1], r[0])):
        running[k] = running.get(k, Decimal(0)) + v
        expected[(p, s)] = running[k]
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(0, 40))
def test_latest_message_does_not_depend_on_the_cut(spark, rows, cut):
    from orderflow.operators import detail

    df = spark.createDataFrame(
        [(p, s, k, float(v)) for p, s, k, v in rows], "partition int, seq long, delivery_id string, food_price double"
    ).withColumn("broker_ts", F.timestamp_seconds(F.col("seq") * 60 + F.col("partition")))
    payload = ["food_price"]
    whole = detail.chosen_messages(detail.message_candidates(df, payload=payload))
    parts = detail.message_candidates(df.filter(F.col("seq") < cut), payload=payload).unionByName(
        detail.message_candidates(df.filter(F.col("seq") >= cut), payload=payload)
    )
    merged = detail.chosen_messages(detail.merge_candidates(parts))
    assert sorted(whole.collect()) == sorted(merged.collect())
