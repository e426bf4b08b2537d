"""Property tests of the numbering and upsert operators against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from condmon.operators.serial import serial_number
from condmon.operators.upsert import upsert_by_sequence, upsert_rows

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

row = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", "y", "é", "X", None]),
    st.integers(min_value=-2, max_value=3) | st.none(),
)


def _sort_key(value):
    # Ascending with NULLs first; strings compare by code point.
    return (value is not None, value if value is not None else 0)


@SLOW
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=4))
def test_serial_numbers_equal_a_sorted_enumeration(spark, rows, copies):
    rows = rows * copies
    df = spark.createDataFrame(rows, "g string, s string, n int").repartition(3)
    got = serial_number(df, order_cols=["s", "n"], partition_cols=["g"]).collect()
    by_group: dict = {}
    for g, s, n in rows:
        by_group.setdefault(g, []).append((s, n))
    want = set()
    for g, values in by_group.items():
        ordered = sorted(values, key=lambda v: (_sort_key(v[0]), _sort_key(v[1])))
        want |= {(g, i + 1, s, n) for i, (s, n) in enumerate(ordered)}
    assert {(r.g, r.SNO, r.s, r.n) for r in got} == want
    assert len(got) == len(rows)


keyed = st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.sampled_from(["old", "older"]))


@SLOW
@given(st.lists(keyed, max_size=12), st.lists(st.sampled_from(["k1", "k2", "k4", None]), max_size=4, unique=True))
def test_upsert_matches_brute_force_and_is_idempotent_on_keys(spark, stored, batch_keys):
    stored_df = spark.createDataFrame(stored, "k string, v string")
    batch = [(k, f"new-{k}") for k in batch_keys]
    batch_df = spark.createDataFrame(batch, "k string, v string")
    once = upsert_rows(stored_df, batch_df, ["k"])
    want = []
    new = {k: v for k, v in batch if k is not None}
    for k, v in stored:
        want.append((k, new[k]) if k in new else (k, v))
    stored_keys = {k for k, _ in stored if k is not None}
    want += [(k, v) for k, v in batch if k is None or k not in stored_keys]
    got = [(r.k, r.v) for r in once.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    non_null_batch = batch_df.where("k IS NOT NULL")
    again = upsert_rows(upsert_rows(stored_df, non_null_batch, ["k"]), non_null_batch, ["k"])
    assert sorted(again.collect(), key=str) == sorted(upsert_rows(stored_df, non_null_batch, ["k"]).collect(), key=str)


change = st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(min_value=1, max_value=30))


@SLOW
@given(st.lists(change, min_size=1, max_size=10, unique_by=lambda c: c[1]), st.randoms(use_true_random=False))
def test_sequence_upsert_ignores_order_and_batching(spark, changes, rnd):
    # Made-up changes: key, sequence number; the latest per key must win.
    stored = spark.createDataFrame([("k1", "orig", None), ("k3", "orig", None)], "k string, v string, s long")
    shuffled = list(changes)
    rnd.shuffle(shuffled)
    state = stored
    for i in range(0, len(shuffled), 3):
        part = shuffled[i : i + 3]
        latest: dict = {}
        for k, s in part:
            if k not in latest or s > latest[k][1]:
                latest[k] = (k, s)
        batch = spark.createDataFrame([(k, f"v{s}", s) for k, s in latest.values()], "k string, v string, s long")
        state = upsert_by_sequence(state, batch, ["k"], "s")
        state = spark.createDataFrame(state.collect(), "k string, v string, s long")
    final: dict = {}
    for k, s in changes:
        if k not in final or s > final[k]:
            final[k] = s
    want = {("k3", "orig")} | {(k, f"v{s}") for k, s in final.items()}
    if "k1" not in final:
        want.add(("k1", "orig"))
    assert {(r.k, r.v) for r in state.collect()} == want
    assert state.count() == len(want)
