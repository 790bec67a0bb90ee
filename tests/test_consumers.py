"""The journaled consumer, recovery and the plain record streams, checked against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import duck, rows_of
from tests.expected import records_from, starts, text
from tidemark.functions.state import PENDING, current_positions, pending_entries
from tidemark.plans import consume
from tidemark.plans.common import copied_state
from tidemark.sinks.output import read_batches
from tidemark.sinks.state import StateStore
from tidemark.sources.tables import LogTables
from tidemark.streaming.consumer import (
    OUTPUT_SCHEMA,
    GroupConfig,
    JournaledConsumer,
)

GROUP = "orders-enricher"
COLS = ["topic", "partition", "offset", "key", "value"]
STEPS = ("journal", "output", "delivered", "commit", "retire")


class InjectedCrash(RuntimeError):
    pass


class StoppingConsumer(JournaledConsumer):
    """Stops right after one step of a batch, as a crash there would."""

    crash_after = None

    def _stop(self, step: str) -> None:
        if self.crash_after == step:
            raise InjectedCrash(step)

    def _append_journal(self, ranges, status):
        super()._append_journal(ranges, status)
        self._stop("journal" if status == PENDING else "retire")

    def _note_delivered(self, records):
        self._stop("output")
        super()._note_delivered(records)
        self._stop("delivered")

    def _commit(self, ranges, note):
        super()._commit(ranges, note)
        self._stop("commit")


def test_catch_up_delivers_each_record_at_or_above_start_once(spark, sf001):
    _run, c = consume.run_group(spark, sf001, GROUP, {"availableNow": True}, recover_first=False)
    out = read_batches(spark, c.output_root, OUTPUT_SCHEMA)
    assert rows_of(out.select(*COLS)) == records_from(sf001, starts(sf001, GROUP))
    # each batch spans at most the cap per partition, and its journal ranges do too
    spans = out.groupBy("batch_key", "topic", "partition").agg((F.max("offset") - F.min("offset")).alias("s"))
    assert spans.agg(F.max("s")).first()[0] < c.config.cap
    mine = c.store.journal.read().where(F.col("seq") > 0).join(out.select("batch_key").distinct(), "batch_key")
    assert mine.where(F.col("until_offset") - F.col("from_offset") > c.config.cap).count() == 0
    # nothing left pending; positions sit one past the highest delivered offset, or unchanged
    assert pending_entries(c.store.journal.read().where(F.col("group_id") == GROUP)).count() == 0
    top = {(r[0], r[1]): r[2] + 1 for r in out.groupBy("topic", "partition").agg(F.max("offset")).collect()}
    pos = current_positions(c.store.offsets.read().where(F.col("group_id") == GROUP)).collect()
    for r in pos:
        if (r["topic"], r["partition"]) in top:
            assert r["next_offset"] == top[(r["topic"], r["partition"])]


def test_consume_with_journal_columns_and_batches(spark, sf0001):
    df = consume.consume_with_journal(spark, sf0001)
    assert df.columns == ["topic", "partition", "offset", "key", "value", "timestamp", "batch_key"]
    assert rows_of(df.select(*COLS)) == records_from(sf0001, starts(sf0001, GROUP))
    assert df.select("batch_key").distinct().count() > 1


def test_open_committed_stream_is_the_same_multiset(spark, sf0001):
    df = consume.open_committed_stream(spark, sf0001)
    want = sorted(((k, v) for _t, _p, _o, k, v in records_from(sf0001, starts(sf0001, GROUP))), key=repr)
    assert rows_of(df) == want


def test_unknown_subscription_fails_before_reading(spark, sf0001):
    with pytest.raises(Exception, match="unknown"):
        consume.consume_with_journal(spark, sf0001, group_id="billing-sync")


def _pending_batches(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return pending_entries(t.journal().where(F.col("group_id") == GROUP)).collect()


def test_recover_pending_batches_replays_each_pending_range(spark, sf001):
    df = consume.recover_pending_batches(spark, sf001)
    pend = _pending_batches(spark, sf001)
    recs = {(r[0], r[1], r[2]) for r in records_from(sf001, {k: 0 for k in {(p["topic"], p["partition"]) for p in pend}})}
    want = sorted(
        {(p["batch_key"], t, part, o) for p in pend for (t, part, o) in recs
         if t == p["topic"] and part == p["partition"] and p["from_offset"] <= o < p["until_offset"]},
        key=repr,
    )
    assert rows_of(df.select("batch_key", "topic", "partition", "offset")) == want


def test_recover_twice_equals_once(spark, sf0001):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, "recover-twice")
    cfg = GroupConfig.from_table(t.groups(), GROUP)
    c = JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output")
    first = c.recover(t.records())
    rows = rows_of(read_batches(spark, c.output_root, OUTPUT_SCHEMA))
    assert first > 0
    assert c.recover(t.records()) == 0
    assert rows_of(read_batches(spark, c.output_root, OUTPUT_SCHEMA)) == rows
    assert not c.pending()


def test_recovery_refuses_expired_ranges(spark, sf001):
    # audit-exporter has a pending range that starts below the earliest retained offset
    t = LogTables(spark, sf001)
    run, store = copied_state(spark, t, "expired")
    cfg = GroupConfig.from_table(t.groups(), "audit-exporter")
    c = JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output")
    with pytest.raises(Exception, match="earliest"):
        c.recover(t.records())
    assert len(c.pending()) > 0


@pytest.mark.parametrize("step", STEPS)
def test_crash_after_each_step_then_restart_gives_each_record_once(spark, sf0001, step):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, f"crash-{step}")
    cfg = GroupConfig.from_table(t.groups(), GROUP)
    out = f"{run}/output"
    first = StoppingConsumer(spark, cfg, store, t.bounds(), out, batches_per_job=3)
    first.recover(t.records())  # settle inherited pending work before the drill
    first.resolve_start(t.groups())
    expected = records_from(sf0001, dict(first.positions))
    first.crash_after = step
    with pytest.raises(InjectedCrash):
        first.process(t.records())
    again = JournaledConsumer(spark, cfg, store, t.bounds(), out, batches_per_job=3)
    again.recover(t.records())
    again.load_state()
    again.process(t.records())  # the source redelivers the whole batch
    assert not again.pending()
    delivered = rows_of(read_batches(spark, out, OUTPUT_SCHEMA).select(*COLS))
    coords = [r[:3] for r in delivered]
    assert len(coords) == len(set(coords)), "a record was written twice"
    assert set(expected) <= set(delivered)


def test_stream_restart_with_and_without_checkpoint(spark, sf0001, tmp_path):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, "stream-restart")
    cfg = GroupConfig.from_table(t.groups(), GROUP)
    out = f"{run}/output"
    c = StoppingConsumer(spark, cfg, store, t.bounds(), out)
    c.recover(t.records())  # settle inherited pending work before the drill
    out_before = rows_of(read_batches(spark, out, OUTPUT_SCHEMA).select(*COLS))
    c.resolve_start(t.groups())
    expected = sorted(out_before + records_from(sf0001, dict(c.positions)), key=repr)
    c.crash_after = "output"
    from tidemark.sources.tables import read_records_stream

    q = c.start_stream(read_records_stream(spark, t.path("log_records")), f"{run}/cp", {"availableNow": True})
    with pytest.raises(Exception):
        q.awaitTermination()
    for cp in (f"{run}/cp", f"{run}/cp-new"):
        c2 = JournaledConsumer(spark, cfg, store, t.bounds(), out)
        c2.recover(t.records())
        c2.resolve_start(t.groups())
        q2 = c2.start_stream(read_records_stream(spark, t.path("log_records")), cp, {"availableNow": True})
        q2.awaitTermination()
        c2.retire_committed()
        assert rows_of(read_batches(spark, out, OUTPUT_SCHEMA).select(*COLS)) == expected
        assert not c2.pending()


def test_print_offset_ranges_reads_each_record_once(spark, sf0001):
    ranges = [("shop.orders.v2", 0, 0, 10**12), ("shop.orders.v2", 0, 0, 10**12), ("payments.ledger", 1, 5, 5)]
    df = consume.print_offset_ranges(spark, sf0001, ranges)
    want = [r for r in records_from(sf0001, {("shop.orders.v2", 0): 0})]
    assert rows_of(df.select(*COLS)) == want


def test_print_offset_ranges_rejects_bad_ranges(spark, sf0001):
    with pytest.raises(ValueError):
        consume.print_offset_ranges(spark, sf0001, [("shop.orders.v2", 0, 10, 5)])
    with pytest.raises(ValueError):
        consume.print_offset_ranges(spark, sf0001, [("shop.orders.v2", 0, -1, 5)])


def test_print_assigned_stream_only_assigned_partitions(spark, sf0001):
    assign = [("shop.orders.v2", 1, 0), ("payments.ledger", 0, 1136200)]
    df = consume.print_assigned_stream(spark, sf0001, assign)
    want = records_from(sf0001, {("shop.orders.v2", 1): 0, ("payments.ledger", 0): 1136200})
    assert rows_of(df.select(*COLS)) == want


def test_per_partition_hook_sees_offset_order(spark, sf0001):
    import pandas as pd

    from tidemark.streaming.handlers import per_partition

    def first_and_count(pdf: pd.DataFrame) -> pd.DataFrame:
        assert pdf["offset"].is_monotonic_increasing
        return pd.DataFrame({
            "batch_key": [pdf["batch_key"].iloc[0]], "topic": [pdf["topic"].iloc[0]],
            "partition": [int(pdf["partition"].iloc[0])], "first": [int(pdf["offset"].iloc[0])], "n": [len(pdf)],
        })

    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, "hook")
    cfg = GroupConfig.from_table(t.groups(), GROUP)
    schema = "batch_key string, topic string, partition int, first long, n long"
    c = JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output", handler=per_partition(first_and_count, schema))
    c.resolve_start(t.groups())
    c.process(t.records())
    out = read_batches(spark, f"{run}/output", StructType.fromDDL(schema))
    assert out.agg(F.sum("n")).first()[0] == len(records_from(sf0001, starts(sf0001, GROUP)))
    assert out.agg(F.max("n")).first()[0] <= cfg.cap


def test_recover_then_resume_equals_replay_plus_stream_from_new_start(spark, sf001):
    from tests.compare import duck
    from tests.expected import text

    df = consume.recover_then_resume(spark, sf001)
    con = duck(sf001)
    pend = _pending_batches(spark, sf001)
    recs = con.sql('select distinct topic, "partition", "offset", "key", value from log_records').fetchall()
    replayed = [
        (t, p, o, text(k), text(v))
        for b in {r["batch_key"] for r in pend}
        for (t, p, o, k, v) in recs
        if any(e["batch_key"] == b and e["topic"] == t and e["partition"] == p and e["from_offset"] <= o < e["until_offset"]
               for e in pend)
    ]
    pos = {(t, p): n for t, p, n in con.sql('''select topic, "partition", arg_max(next_offset, seq * 1e12 + next_offset)
        from group_offsets where group_id = 'orders-enricher' group by all''').fetchall()}
    for e in pend:
        k = (e["topic"], e["partition"])
        pos[k] = max(pos.get(k, e["until_offset"]), e["until_offset"])
    bounds = {(t, p): (e, l) for t, p, e, l in con.sql(
        'select topic, "partition", earliest_offset, latest_offset from partition_bounds').fetchall()}
    start = {}
    for topic in ("shop.orders.v2", "payments.ledger"):
        parts = [k for k in bounds if k[0] == topic]
        if all(k in pos for k in parts):  # unset policy: position, raised to earliest
            start.update({k: max(pos[k], bounds[k][0]) for k in parts})
        else:  # a partition without a position sends the whole topic to the log end
            start.update({k: bounds[k][1] for k in parts})
    streamed = records_from(sf001, start)
    assert rows_of(df) == sorted(replayed + streamed, key=repr)


def test_started_group_runs_until_stopped(spark, sf0001):
    q = consume.start_group(spark, sf0001, GROUP, {"processingTime": "500 milliseconds"})
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert not q.isActive


@pytest.mark.parametrize("group", [
    "orders-enricher", "telemetry-archiver", "fraud-scorer", "click-sessionizer",
    "inventory-mirror", "audit-exporter", "Orders-Enricher", "replay-tool",
])
def test_catch_up_for_every_group_matches_the_start_rule(spark, sf0001, group):
    df = consume.catch_up_available_now(spark, sf0001, group_id=group)
    assert rows_of(df) == records_from(sf0001, starts(sf0001, group))


@pytest.mark.parametrize("newest_first", [False, True])
def test_interleaved_files_one_per_micro_batch_lose_nothing(spark, sf0001, tmp_path, newest_first):
    """Files that hold every third offset, read one at a time, by runs that stop and go on with the same state."""
    import os
    import shutil

    for name in os.listdir(sf0001):
        if not name.startswith("log_records"):
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    records = spark.read.parquet(os.path.join(sf0001, "log_records.parquet"))
    (tmp_path / "log_records.parquet").mkdir()
    state = str(tmp_path / "state")
    seen = 0
    for part in (2, 0, 1) if newest_first else (0, 1, 2):
        made = tmp_path / f"part-{part}"
        records.where(F.col("offset") % 3 == part).coalesce(1).write.parquet(str(made))
        file = next(f for f in os.listdir(made) if f.startswith("part-"))
        shutil.copy(made / file, tmp_path / "log_records.parquet" / f"part-{part}.parquet")
        _run, c = consume.run_group(spark, str(tmp_path), GROUP, {"availableNow": True}, recover_first=False, state_dir=state)
        delivered = rows_of(read_batches(spark, c.output_root, OUTPUT_SCHEMA).select(*COLS))
        assert len(delivered) > seen and len({r[:3] for r in delivered}) == len(delivered)
        seen = len(delivered)
    assert delivered == records_from(sf0001, starts(sf0001, GROUP))


def test_micro_batches_in_any_order_deliver_every_record(spark, sf0001):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, "any-order")
    c = JournaledConsumer(spark, GroupConfig.from_table(t.groups(), "fraud-scorer"), store, t.bounds(), f"{run}/output")
    c.resolve_start(t.groups())
    for part in (1, 0, 1, 2):
        c.process(t.records().where(F.col("offset") % 3 == part))
    delivered = rows_of(read_batches(spark, f"{run}/output", OUTPUT_SCHEMA).select(*COLS))
    assert delivered == records_from(sf0001, starts(sf0001, "fraud-scorer"))


@pytest.mark.parametrize("step", STEPS)
def test_crash_in_a_batch_of_late_records(spark, sf0001, step):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, f"late-{step}")
    cfg = GroupConfig.from_table(t.groups(), GROUP)
    first = StoppingConsumer(spark, cfg, store, t.bounds(), f"{run}/output")
    first.recover(t.records())
    before = rows_of(read_batches(spark, f"{run}/output", OUTPUT_SCHEMA).select(*COLS))
    first.resolve_start(t.groups())
    expected = sorted(before + records_from(sf0001, dict(first.positions)), key=repr)
    even, odd = (t.records().where(F.col("offset") % 2 == r) for r in (0, 1))
    first.process(even)
    first.crash_after = step
    with pytest.raises(InjectedCrash):
        first.process(odd)
    again = JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output")
    again.recover(t.records())
    again.process(odd)
    again.process(even)
    assert rows_of(read_batches(spark, f"{run}/output", OUTPUT_SCHEMA).select(*COLS)) == expected


def test_dead_letters_are_set_aside_once(spark, sf0001, tmp_path):
    import json

    from tests.compare import duck

    state = str(tmp_path / "group")
    df = consume.consume_with_dead_letters(spark, sf0001, "fraud-scorer", state_dir=state)
    values = {tuple(r[:3]): r[3] for r in duck(sf0001).sql('select distinct topic, "partition", "offset", value from log_records').fetchall()}

    def outcome(value):
        if value is None:
            return "deleted"
        try:
            return "accepted" if isinstance(json.loads(bytes(value).decode()), dict) else "rejected"
        except ValueError:
            return "rejected"

    expected = [(*r[:3], outcome(values[r[:3]])) for r in records_from(sf0001, starts(sf0001, "fraud-scorer"))]
    assert rows_of(df) == sorted(expected, key=repr)
    aside = {tuple(r[:3]): bytes(r[3]) for r in consume.dead_letters(spark, state).collect()}
    assert aside == {r[:3]: bytes(values[r[:3]]) for r in expected if r[3] == "rejected"} and aside


def test_json_object_check():
    from tidemark.streaming.handlers import is_json_object

    good = [b"{}", b' {"a": [1, -2.5e3, null]}\n', b'{"a":1,"a":2}', b'{"n": ' + b"9" * 5000 + b"}"]
    bad = [b"", b"[]", b"{} {}", b'{"a": NaN}', b'{"a": "\xff"}', b"{'a': 1}", b'{"a": 01}', b"\xef\xbb\xbf{}"]
    assert all(map(is_json_object, good)) and not any(map(is_json_object, bad))


def _totals(tables_dir: str) -> list[tuple]:
    start, totals = starts(tables_dir, GROUP), {}
    rows = duck(tables_dir).sql('select distinct topic, "partition", "offset", "key", value from log_records').fetchall()
    for t, p, o, k, v in rows:
        if (t, p) in start and o >= start[(t, p)]:
            n, size = totals.get((t, text(k)), (0, 0))
            totals[(t, text(k))] = n + 1, size + len(v or b"")
    return sorted(((t, k, n, size) for (t, k), (n, size) in totals.items()), key=repr)


def test_key_totals_count_each_record_once_across_a_failed_run_and_a_restart(spark, sf0001, tmp_path):
    def fails(batch):
        raise RuntimeError("stopped")

    state = str(tmp_path / "state")
    with pytest.raises(Exception, match="stopped"):
        consume.run_group(spark, sf0001, GROUP, {"availableNow": True}, recover_first=True, state_dir=state, handler=fails, own_journal=True)
    for _ in range(2):
        assert rows_of(consume.consume_key_totals(spark, sf0001, state_dir=state)) == _totals(sf0001)


MISSED = """
with pos as (select group_id, topic, "partition", arg_max(next_offset, (seq, next_offset)) as hi, arg_min(next_offset, (seq, next_offset)) as lo
             from group_offsets group by all)
select distinct p.group_id, r.topic, r."partition", r."offset", r."key", r.value from log_records r
join pos p on p.topic = r.topic and p."partition" = r."partition" and r."offset" >= p.lo and r."offset" < p.hi
where not exists (select 1 from batch_journal j where j.group_id = p.group_id and j.topic = r.topic and j."partition" = r."partition"
                  and j.from_offset <= r."offset" and r."offset" < j.until_offset)
"""


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_backfill_delivers_what_no_batch_held(spark, request, tmp_path, dataset):
    tables_dir, state = request.getfixturevalue(dataset), str(tmp_path / "state")
    want = sorted(((g, t, p, o, text(k), text(v)) for g, t, p, o, k, v in duck(tables_dir).sql(MISSED).fetchall()), key=repr)
    assert want
    assert rows_of(consume.backfill_missed_records(spark, tables_dir, state)) == want
    store = StateStore(spark, f"{state}/state")
    assert store.journal.read().where("batch_key LIKE 'backfill-%'").count() > 0
    assert pending_entries(store.journal.read()).where("batch_key LIKE 'backfill-%'").count() == 0
    assert consume.backfill_missed_records(spark, tables_dir, state).count() == 0


def test_backfill_that_stopped_before_its_output_is_finished_by_the_next_run(spark, sf0001, tmp_path, monkeypatch):
    state = str(tmp_path / "state")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(consume, "write_batches", stop)
        with pytest.raises(RuntimeError):
            consume.backfill_missed_records(spark, sf0001, state)
    assert consume.backfill_missed_records(spark, sf0001, state).count() == len(duck(sf0001).sql(MISSED).fetchall())
