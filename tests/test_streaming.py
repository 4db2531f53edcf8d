"""Test that stream output is unaffected by arrival order, batching, redelivery and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchform.plans import names_sql, streams, streams_sql
from matchform.sources.store import Store
from matchform.sources.tables import read_sources, stream_source
from matchform.streaming import fixtures, results
from tests.helpers import (
    FaultInjectingStore,
    arrow_table,
    assert_same_rows,
    to_sorted_tuples,
)

SETTLEMENT_INPUTS = (["fixture_list", "result_updates"], ["team_aliases", "leagues"])
# (job, streaming tables, static tables, number of writes before a micro-batch's final write)
JOBS = [
    (results.ingest_result_files, ["result_files"], [], 1),
    (partial(results.keep_season_totals, redelivers=True), ["match_results"], [], 0),
    (results.keep_form_table, ["match_results"], [], 1),
    (results.keep_match_states, ["result_updates"], [], 1),
    (results.watch_update_delays, ["result_updates"], [], 0),
    (fixtures.ingest_fixture_pages, ["fixture_pages"], ["leagues"], 2),
    (
        partial(fixtures.flag_unmapped_names, redelivers=True),
        ["fixture_list"],
        ["team_aliases"],
        0,
    ),
    (fixtures.settle_fixtures, *SETTLEMENT_INPUTS, 0),
]


@pytest.mark.parametrize("job, streamed, static, writes_before_stop", JOBS)
def test_incremental_run_with_restart_matches_single_run(
    spark, data, tmp_path, job, streamed, static, writes_before_stop
):
    def run_job(store: Store, source_dir: str) -> None:
        inputs = [stream_source(spark, source_dir, name) for name in streamed]
        job(store, *inputs, *read_sources(spark, data.path, *static)).awaitTermination()

    def write_input_batch(part: int) -> None:
        for name in streamed:
            rows = data.rows(name)
            random.Random(9).shuffle(rows)
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            redelivered = rows[:10:2]
            pq.write_table(
                arrow_table(name, rows[part::2] + part * redelivered),
                table_dir / f"{part}",
            )

    baseline = Store(spark, tmp_path / "at_once")
    incremental = Store(spark, tmp_path / "piecemeal")
    run_job(baseline, data.path)
    write_input_batch(0)
    run_job(incremental, str(tmp_path))
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job(FaultInjectingStore(incremental, writes_before_stop), str(tmp_path))
    run_job(incremental, str(tmp_path))

    assert incremental.names() == baseline.names()
    for name in baseline.names():
        expected = to_sorted_tuples(baseline.read(name))
        assert expected and to_sorted_tuples(incremental.read(name)) == expected


@pytest.mark.parametrize(
    "table, expected, groups",
    [
        (results.SEASON_TOTALS, streams_sql.SEASON_TOTALS, streams_sql.SEASON_TOTALS),
        (
            fixtures.UNMAPPED_NAMES,
            streams_sql.UNMAPPED_NAMES,
            f"SELECT DISTINCT team_name FROM ({names_sql.FIXTURE_TEAMS})",
        ),
    ],
    ids=["teams", "names"],
)
def test_state_has_one_row_per_group_across_batches(
    spark, data, tmp_path, table, expected, groups
):
    _, [source], lookups = streams.STREAMS[table]
    for name in (source, *lookups):
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(2):
            rows = arrow_table(name, data.rows(name)[part::2])
            pq.write_table(rows, tmp_path / f"{name}.parquet" / str(part))
    store = Store(spark, tmp_path / "store")
    query = streams.start(store, table, str(tmp_path), files_per_batch=1)
    query.awaitTermination()
    assert_same_rows(store.read(table), data.sql(expected))
    assert query.lastProgress.batchId == 1
    state_row_counts = [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ]
    assert state_row_counts == [len(data.sql(groups))]


def test_settlement_with_watermarks(spark, data, tmp_path):
    streamed, static = SETTLEMENT_INPUTS
    inputs = [stream_source(spark, data.path, name) for name in streamed]
    store = Store(spark, tmp_path)
    lookups = read_sources(spark, data.path, *static)
    query = fixtures.settle_fixtures(store, *inputs, *lookups, max_lateness="7 days")
    query.awaitTermination()
    assert_same_rows(
        store.read(fixtures.SETTLEMENTS), data.sql(streams_sql.SETTLEMENTS)
    )
    assert all(
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    )
