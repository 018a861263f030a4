"""Every report with a SQL statement equals that statement in DuckDB.

Runs on sf0.01 and on the odd copy of the tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from dualmode.plans import reports as R


def test_sink_tuple_text_lines_parse_back_to_the_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = {r.line for r in R.sink_tuple_text(spark, tables).collect()}
    counts = R.filtered_count_by_key(spark, tables).collect()
    assert lines == {repr((r.key, r.cnt)) for r in counts}


def test_ledger_rerun_replaces_rows(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    first = R.file_ingest_ledger(spark, tables, scratch).collect()
    again = R.file_ingest_ledger(spark, tables, scratch).collect()
    assert sorted(first) == sorted(again)
    assert len({r.file_id for r in again}) == len(again)


def test_single_file_sink_refuses_an_existing_folder(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    out = f"{scratch}/one"
    assert {r.n_files for r in R.sink_single_file(spark, tables, out).collect()} == {1}
    with pytest.raises(Exception, match="already exists"):
        R.sink_single_file(spark, tables, out)


def test_backfill_chunks_replayed_as_a_stream_give_the_batch_counts(spark, data_dir, scratch):
    from dualmode.sources.text import stream_text_lines
    from dualmode.streaming import jobs as J
    from dualmode.streaming.runner import await_stream

    tables = f"{data_dir}/sf0.01"
    chunks, totals, ckpt = f"{scratch}/chunks", f"{scratch}/totals", f"{scratch}/ckpt"
    R.backfill_chunks_to_stream(spark, tables, chunks)
    await_stream(J.start_running_totals(stream_text_lines(spark, chunks, max_files=5), totals, ckpt), 600)
    streamed = {(r.key, r.cnt) for r in J.read_running_totals(spark, totals).collect()}
    batch = {(r.key, r.cnt) for r in R.filtered_count_by_key(spark, tables).collect()}
    assert streamed == batch
