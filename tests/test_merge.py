"""Merge laws: the hand-worked example, equality with applying rows one by one, idempotence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedtables.operators.merge import classify_changes, full_refresh, upsert, upsert_keep_non_null, upsert_newest

SCHEMA = "k int, a int, b int, seq int"
TARGET = [(1, 10, 100, 0), (2, 20, 200, 0)]
BATCH = [(2, 21, 201, 1), (2, 22, None, 2), (3, None, 300, 3)]


def rows(df):
    return sorted(tuple(r[c] for c in ("k", "a", "b")) for r in df.collect())


def test_hand_worked_merges(spark):
    target, batch = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    assert rows(upsert(target, batch, ["k"], ["seq"])) == [(1, 10, 100), (2, 22, None), (3, None, 300)]
    assert rows(upsert_keep_non_null(target, batch, ["k"], ["seq"])) == [(1, 10, 100), (2, 22, 201), (3, None, 300)]
    assert rows(full_refresh(batch)) == [(2, 21, 201), (2, 22, None), (3, None, 300)]


def test_null_keys_never_enter(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame([(None, 1, 1, 5)], SCHEMA)
    assert rows(upsert(target, batch, ["k"], ["seq"])) == [(1, 10, 100), (2, 20, 200)]


def test_classify_changes(spark):
    target, batch = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    got = sorted((r["k"], r["change"]) for r in classify_changes(target, batch, ["k"]).collect())
    assert got == [(2, "update"), (2, "update"), (3, "insert")]


def apply_one_by_one(target, batch, keep_non_null):
    state = {k: (a, b) for k, a, b, _ in target}
    for k, a, b, _ in sorted(batch, key=lambda r: r[3]):
        if k is None:
            continue
        if keep_non_null and k in state:
            old = state[k]
            state[k] = (a if a is not None else old[0], b if b is not None else old[1])
        else:
            state[k] = (a, b)
    return sorted((k, a, b) for k, (a, b) in state.items())


values = st.one_of(st.none(), st.integers(-3, 3))
batches = st.lists(st.tuples(st.integers(0, 4), values, values), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=batches)
def test_upserts_equal_row_by_row(spark, batch):
    batch = [(k, a, b, i + 1) for i, (k, a, b) in enumerate(batch)]
    target = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    merged = upsert(target, b, ["k"], ["seq"])
    assert rows(merged) == apply_one_by_one(TARGET, batch, False)
    assert rows(upsert(merged, b, ["k"], ["seq"])) == rows(merged)
    kept = upsert_keep_non_null(target, b, ["k"], ["seq"])
    assert rows(kept) == apply_one_by_one(TARGET, batch, True)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=batches, cut=st.integers(0, 8))
def test_newest_wins_in_any_split(spark, batch, cut):
    batch = [(k, a, b, i + 1) for i, (k, a, b) in enumerate(batch)]
    target = spark.createDataFrame(TARGET, SCHEMA)
    whole = upsert_newest(target, spark.createDataFrame(batch, SCHEMA), ["k"], ["seq"])
    first, second = batch[:cut], batch[cut:]
    late_first = upsert_newest(upsert_newest(target, spark.createDataFrame(second, SCHEMA), ["k"], ["seq"]),
                               spark.createDataFrame(first, SCHEMA), ["k"], ["seq"])
    assert rows(whole) == rows(late_first)
