"""The batch job and the streaming jobs on small landing folders built here.

The chunks below are made up for the tests: two files covering the
threshold boundary, a repeated line, a late line, a negative value and a
key that never passes.
"""

from __future__ import annotations

import os
import threading

import pytest
from conftest import write_files
from pyspark.sql import functions as F
from dualmode.sources.text import read_text_lines, scan_text_lines, stream_text_lines
from dualmode.streaming import jobs as J
from dualmode.streaming import runner
from dualmode.streaming.runner import await_stream, batch_writer, read_batches, run_as_stream, start_stream, write_batch

CHUNK0 = (
    "2030-01-01 00:00:01,red,51\n"
    "2030-01-01 00:00:02,red,50\n"
    "2030-01-01 00:00:03,blue,99\n"
    "2030-01-01 00:00:03,blue,99\n"
    "2030-01-01 00:00:04,grey,3\n"
)
CHUNK1 = (
    "2030-01-01 00:00:09,red,70\n"
    "2029-12-31 23:00:00,green,88\n"
    "2030-01-01 00:00:10,blue,-60\n"
    "2030-01-01 00:00:11,grey,50\n"
)
TOTALS = {"red": 2, "blue": 2, "green": 1}


def _land(folder, chunks):
    files = {f"2030/01/01/chunk{i}.csv": text for i, text in enumerate(chunks)}
    write_files(folder, files, {k: 1_000_000 + i for i, k in enumerate(files)})


def _counts(df, key="key", cnt="cnt"):
    return {r[key]: r[cnt] for r in df.collect()}


def test_reader_keeps_lines_exactly(spark, scratch):
    text = "\ufeffa,b,1\n\n  spaced ,x,2\r\nlast,no,3"
    write_files(scratch, {"f.csv": text, "empty.csv": ""})
    rows = read_text_lines(spark, scratch).orderBy("line_no").collect()
    assert [r.line for r in rows] == ["\ufeffa,b,1", "", "  spaced ,x,2\r", "last,no,3"]
    assert [r.line_no for r in rows] == [1, 2, 3, 4]
    assert scan_text_lines(spark, scratch).count() == 4


def _stream_counts(spark, land, out, ckpt, **kw):
    query = J.start_per_batch_key_counts(stream_text_lines(spark, land, max_files=1), out, ckpt, **kw)
    await_stream(query, 300)
    return read_batches(spark, out, J.FILE_KEY_COUNTS_SCHEMA)


def test_stream_counts_each_batch_alone(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _land(land, [CHUNK0, CHUNK1])
    got = {(r.batch_id, r.key): r.cnt for r in _stream_counts(spark, land, out, ckpt).collect()}
    assert got == {(0, "red"): 1, (0, "blue"): 2, (1, "red"): 1, (1, "green"): 1}


def test_stream_emits_tuple_lines_on_executors(spark, scratch):
    land, out, ckpt, cap = (os.path.join(scratch, n) for n in ("in", "out", "ckpt", "cap"))
    _land(land, [CHUNK0, CHUNK1])

    def capture(batch_id, lines):
        rows = list(lines)
        if rows:
            os.makedirs(cap, exist_ok=True)
            with open(os.path.join(cap, f"b{batch_id}-{os.getpid()}-{id(rows)}.txt"), "w") as fh:
                fh.write("\n".join(rows) + "\n")

    _stream_counts(spark, land, out, ckpt, emit=capture)
    got = set()
    for name in os.listdir(cap):
        with open(os.path.join(cap, name)) as fh:
            got |= {(name.split("-")[0], line) for line in fh.read().splitlines()}
    assert got == {("b0", "('red', 1)"), ("b0", "('blue', 2)"), ("b1", "('red', 1)"), ("b1", "('green', 1)")}


def test_result_is_written_and_handed_over_at_the_same_time(spark, scratch, monkeypatch):
    both, handed = threading.Barrier(2, timeout=60), []

    def write(rows, out_dir, batch_id):
        both.wait()
        write_batch(rows, out_dir, batch_id)

    def hand_over(rows, batch_id):
        both.wait()
        handed.append((batch_id, rows.count()))

    monkeypatch.setattr(runner, "write_batch", write)
    batch_writer(lambda b: b.where("id > 2"), scratch, hand_over)(spark.range(5), 7)
    assert handed == [(7, 2)]
    assert sorted(r.id for r in read_batches(spark, scratch).collect()) == [3, 4]


def test_failed_hand_over_fails_the_batch(spark, scratch):
    def hand_over(rows, batch_id):
        raise ValueError("no receiver")

    with pytest.raises(ValueError, match="no receiver"):
        batch_writer(lambda b: b, scratch, hand_over)(spark.range(5), 0)


def test_lines_are_parsed_by_one_plan_for_all_batches(spark, scratch, monkeypatch):
    land = os.path.join(scratch, "in")
    _land(land, [CHUNK0, CHUNK1])
    planned = []
    for name in ("valid_records", "classify_lines"):
        parse = getattr(J, name)
        monkeypatch.setattr(J, name, lambda lines, name=name, parse=parse: planned.append(name) or parse(lines))
    counts = _stream_counts(spark, land, f"{scratch}/out", f"{scratch}/ckpt", emit=lambda b, lines: None)
    await_stream(J.start_per_file_audit(stream_text_lines(spark, land, max_files=1), *(f"{scratch}/{n}" for n in ("audit", "bad", "ckpt2"))), 300)
    assert planned == ["valid_records", "classify_lines"]
    assert {r.batch_id for r in counts.collect()} == {r.batch_id for r in read_batches(spark, f"{scratch}/audit").collect()} == {0, 1}


def test_lines_of_a_running_stream_are_written_by_batch(spark, scratch):
    land, out, ckpt, lines = (os.path.join(scratch, n) for n in ("in", "out", "ckpt", "lines"))
    _land(land, [CHUNK0])
    query = J.start_per_batch_key_counts(stream_text_lines(spark, land, max_files=1), out, ckpt, trigger=None, lines_dir=lines)
    try:
        query.processAllAvailable()
        write_files(land, {"later.csv": CHUNK1})
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.batch_id, r.value) for r in spark.read.text(lines).collect()}
    assert got == {(0, "('red', 1)"), (0, "('blue', 2)"), (1, "('red', 1)"), (1, "('green', 1)")}


def test_running_totals_survive_restart(spark, scratch):
    land, totals, ckpt = (os.path.join(scratch, n) for n in ("in", "totals", "ckpt"))
    _land(land, [CHUNK0])
    await_stream(J.start_running_totals(stream_text_lines(spark, land), totals, ckpt), 300)
    assert _counts(J.read_running_totals(spark, totals)) == {"red": 1, "blue": 2}
    write_files(land, {"2030/01/02/chunk1.csv": CHUNK1}, {"2030/01/02/chunk1.csv": 2_000_000})
    await_stream(J.start_running_totals(stream_text_lines(spark, land), totals, ckpt), 300)
    await_stream(J.start_running_totals(stream_text_lines(spark, land), totals, ckpt), 300)
    assert _counts(J.read_running_totals(spark, totals)) == TOTALS


def test_retried_batch_replaces_its_partial_output(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _land(land, [CHUNK0, CHUNK1])
    handler = batch_writer(J.file_key_counts, out)
    fired = []

    def flaky(df, batch_id):
        if batch_id == 1 and not fired:
            fired.append(1)
            df.limit(1).select(F.lit("junk").alias("file"), F.lit("junk").alias("key"), F.lit(9).cast("long").alias("cnt")).write.mode("overwrite").parquet(f"{out}/batch_id=1")
            raise RuntimeError("made-up failure after a partial write")
        handler(df, batch_id)

    lines = stream_text_lines(spark, land, max_files=1)
    with pytest.raises(Exception):
        await_stream(start_stream(lines, flaky, ckpt), 300)
    await_stream(start_stream(stream_text_lines(spark, land, max_files=1), handler, ckpt), 300)
    got = {(r.batch_id, r.key): r.cnt for r in read_batches(spark, out).collect()}
    assert got == {(0, "red"): 1, (0, "blue"): 2, (1, "red"): 1, (1, "green"): 1}


def test_run_as_stream_equals_the_table_transform(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _land(land, [CHUNK0 + "2030-01-01 00:00:05,blue,099\n", CHUNK1])
    await_stream(run_as_stream(J.file_key_distinct_values, stream_text_lines(spark, land, max_files=1), out, ckpt), 300)
    streamed = {(r.file.rsplit("/", 1)[1], r.key, r.n_vals) for r in read_batches(spark, out).collect()}
    table = {
        (r.file.rsplit("/", 1)[1], r.key, r.n_vals)
        for r in J.file_key_distinct_values(read_text_lines(spark, land)).collect()
    }
    assert streamed == table == {("chunk0.csv", "red", 1), ("chunk0.csv", "blue", 1), ("chunk1.csv", "red", 1), ("chunk1.csv", "green", 1)}


def _made_up_lines(rng) -> list[str]:
    """Lines made up for the test, valid and malformed ones mixed."""
    keys = ["AB123", "ab123", "AB123 ", '"AB123"', "", "ÉA001", "CD456"]
    vals = ["51", "50", " 99", "+70", "051", "-60", "5_1", "1e2", "", "9223372036854775808"]
    out = []
    for i in range(120):
        roll = rng.random()
        if roll < 0.05:
            out.append("")
        elif roll < 0.1:
            out.append("ts,key,val")
        elif roll < 0.15:
            out.append("2031-03-01 00:00:00;AB123;60")
        else:
            out.append(f"2031-03-01 00:{i % 60:02d}:00,{rng.choice(keys)},{rng.choice(vals)}")
    return out


def test_since_skips_files_modified_at_or_before_the_cut(spark, scratch):
    import datetime as dt

    land, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    cut = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    t = cut.timestamp()
    write_files(
        land,
        {"old.csv": CHUNK0, "edge.csv": CHUNK0, "new.csv": CHUNK1},
        {"old.csv": t - 60, "edge.csv": t, "new.csv": t + 60},
    )
    batch = {r.file.rsplit("/", 1)[1] for r in read_text_lines(spark, land, since=cut).collect()}
    assert batch == {"new.csv"}
    query = J.start_per_batch_key_counts(stream_text_lines(spark, land, since=cut), out, ckpt, emit=lambda b, lines: None)
    await_stream(query, 300)
    assert _counts(read_batches(spark, out).groupBy("key").agg(F.sum("cnt").alias("cnt"))) == {"red": 1, "green": 1}


def test_a_batch_of_one_file_is_counted_without_a_shuffle(spark, scratch):
    write_files(f"{scratch}/in", {"a.txt": "t,A,60\nt,B,70\n", "b.txt": "t,A,80\n"})
    plans = []

    def keep_plan(batch, batch_id):
        plans.append(J.file_key_counts(batch)._jdf.queryExecution().executedPlan().toString())

    await_stream(start_stream(stream_text_lines(spark, f"{scratch}/in", max_files=1), keep_plan, f"{scratch}/checkpoint"))
    assert len(plans) == 2 and not any("Exchange" in p for p in plans)


def test_many_files_of_a_batch_are_looked_up_by_few_tasks(spark, scratch):
    write_files(f"{scratch}/in", {f"{i}.txt": f"t,A,{i}\n" for i in range(60)})
    query = J.start_file_line_counts(stream_text_lines(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    await_stream(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert read_batches(spark, f"{scratch}/out").count() == 60
    assert tasks and max(tasks) <= 2 * spark.sparkContext.defaultParallelism


def test_logs_on_a_local_disk_are_written_the_cheap_way(spark, scratch):
    _land(f"{scratch}/land", [CHUNK0])
    used = []

    def run(name):
        lines = stream_text_lines(spark, f"{scratch}/land")
        await_stream(start_stream(lines, lambda b, _: used.append(b.sparkSession.conf.get(runner.LOG_WRITER, None)), f"{scratch}/{name}"))

    run("ours")
    assert used == [runner.LOCAL_LOG_WRITER]
    assert spark.conf.get(runner.LOG_WRITER, None) is None
    own = runner.LOCAL_LOG_WRITER.replace("FileSystemBased", "FileContextBased")
    spark.conf.set(runner.LOG_WRITER, own)
    try:
        run("own")
        assert used[1:] == [own] and spark.conf.get(runner.LOG_WRITER) == own
    finally:
        spark.conf.unset(runner.LOG_WRITER)
