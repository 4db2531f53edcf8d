"""Test that stored tables survive interrupted writes and their maintenance jobs are idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchform.jobs import alias_upkeep, maintenance, refresh
from matchform.jobs.stored_sql import query_tables
from matchform.plans import results_sql
from matchform.sources import store as store_module
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources
from tests.helpers import (
    FaultInjectingStore,
    assert_same_rows,
    create_df,
    to_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path)


def read_all_tables(store: Store) -> dict[str, list]:
    return {name: to_sorted_tuples(store.read(name)) for name in store.names()}


def test_replace_overwrites_data_and_schema(spark, store):
    store.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), ["key"])
    store.patch("t", create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), ["key"])
    snapshot_df = store.read("t")
    store.replace("t", create_df(spark, "other date", []))
    assert (store.read("t").dtypes, store.read("t").count()) == ([("other", "date")], 0)
    assert to_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert len(store.superseded_folders()) == 2
    with pytest.raises(KeyError):
        store.read("absent")


@pytest.mark.parametrize("max_patches", [2, 32])
def test_patch_upserts_and_deletes_rows_by_key(spark, store, monkeypatch, max_patches):
    monkeypatch.setattr(store_module, "MAX_PATCHES", max_patches)
    rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]
    store.replace("t", create_df(spark, KEY_VALUE_SCHEMA, rows), ["key"])
    store.patch(
        "t",
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 6), (None, 7), ("d", 8)]),
        ["key"],
    )
    store.patch(
        "t",
        create_df(spark, KEY_VALUE_SCHEMA, [("d", 9)]),
        ["key"],
        create_df(spark, KEY_VALUE_SCHEMA, zip("abd")),
    )
    store.patch(
        "t", create_df(spark, KEY_VALUE_SCHEMA, [("b", 10), ("b", 10)]), ["key"]
    )
    assert to_sorted_tuples(store.read("t")) == [
        (None, 7),
        ("b", 10),
        ("b", 10),
        ("c", 4),
        ("d", 9),
    ]


def test_read_matching_returns_only_requested_keys(spark, store):
    store.replace(
        "t",
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3), ("d", 4)]),
        ["key"],
    )
    store.patch("t", create_df(spark, KEY_VALUE_SCHEMA, [("c", 5)]), ["key"])
    keys_df = create_df(spark, KEY_VALUE_SCHEMA, zip("aac"))
    assert to_sorted_tuples(store.read_matching("t", keys_df, ["key"])) == [
        ("a", 1),
        ("c", 5),
    ]
    assert to_sorted_tuples(store.read_matching("t", keys_df.limit(0), ["key"])) == []


def test_patch_rejects_mismatched_table_key(spark, store):
    store.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="has the key"):
        store.patch("t", create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), ["key"])


def test_updating_one_division_neither_reads_nor_rewrites_other_partitions(
    spark, data, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 1)
    matches_df, updates_df = read_sources(
        spark, data.path, "match_results", "result_updates"
    )
    maintenance.load_matches(store, matches_df)
    maintenance.build_form_table(store)
    division_filter = "season = '2425' AND div_code = 'OPEN0'"
    [(target_file,)] = set(
        to_sorted_tuples(
            store.read("matches").filter(division_filter).select(F.input_file_name())
        )
    )
    target_partition = Path(target_file).parent.name
    other_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != target_partition
    }
    assert len(other_files) > 10

    # Deliberately corrupt the other partitions so that any read of them fails.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    maintenance.update_form_table(store, updates_df.filter(division_filter))
    for file, content in other_files.items():
        file.write_bytes(content)

    for name in (maintenance.MATCHES, maintenance.UPDATED_FORM_TABLE):
        written_files = set((tmp_path / name).rglob("*.parquet")) - other_files.keys()
        assert {file.parent.name for file in written_files} == {target_partition}
        assert (
            f"{tmp_path}/{name}/table_version=1/{target_partition}"
            in store.superseded_folders()
        )
        assert f"{tmp_path}/{name}/table_version=1" not in store.superseded_folders()
    form_df = store.read(maintenance.UPDATED_FORM_TABLE)
    expected = data.sql(
        f"FROM ({results_sql.UPDATED_FORM_TABLE}) WHERE {division_filter}"
    )
    assert_same_rows(form_df.filter("touched"), expected)
    assert form_df.count() > len(expected)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), ["key"])
    failing_df = spark.range(8).selectExpr("'a' AS key", "int(1 / (7 - id)) AS value")
    with pytest.raises(PySparkException):
        store.replace("t", failing_df)
    with pytest.raises(PySparkException):
        store.patch("t", failing_df, ["key"])
    store.patch("t", create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), ["key"])
    assert to_sorted_tuples(store.read("t")) == [("a", 1), ("b", 2)]


def test_sql_parameters_are_bound_as_literals(spark, store):
    # Simulated SQL injection attempt.
    injection_payload = "x' OR '1' = '1"
    store.replace(
        "form_table", create_df(spark, "div_code string, team string", zip("12", "AB"))
    )
    store.replace(
        "leagues",
        create_df(spark, "leagues", [("1", "Oak League"), ("2", injection_payload)]),
    )
    query = "SELECT team FROM standings WHERE league = :league"
    assert to_sorted_tuples(
        query_tables(store, query, {"league": injection_payload})
    ) == [("B",)]
    assert to_sorted_tuples(query_tables(store, query, {"league": "oak league"})) == []


def test_refresh_after_interruption_produces_same_five_tables(spark, data, store):
    inputs = read_sources(spark, data.path, "result_files", "fixture_pages", "leagues")
    refresh.refresh(store, *inputs)
    initial_tables = read_all_tables(store)
    assert len(initial_tables) == 5 and all(initial_tables.values())
    with pytest.raises(InterruptedError):
        refresh.refresh(FaultInjectingStore(store, writes=2), *inputs, season="2324")
    refresh.refresh(store, *inputs)
    assert read_all_tables(store) == initial_tables

    refresh.refresh(store, *inputs, season="2324", season_games=None)
    assert store.names() == [refresh.FIXTURES, refresh.FORM_RESULTS, refresh.FORM_TABLE]
    assert set(to_sorted_tuples(store.read(refresh.FORM_TABLE), "season")) == {
        ("2324",)
    }
    active_files = {
        Path(file).name
        for name in store.names()
        for file in store.read(name).inputFiles()
    }
    superseded_dirs = store.superseded_folders()
    for file in Path(store.root).rglob("*.parquet"):
        assert (file.name in active_files) != (str(file.parent) in superseded_dirs)


def test_validation_accepts_or_quarantines_every_row_unchanged(spark, data, store):
    matches_df = read_source(spark, data.path, "match_results")
    maintenance.validate_results(store, matches_df)
    quarantined_df = store.read(maintenance.QUARANTINED_RESULTS).drop("faults")
    combined_df = store.read(maintenance.CLEAN_RESULTS).unionByName(quarantined_df)
    assert (
        combined_df.count() == matches_df.count()
        and matches_df.exceptAll(combined_df).isEmpty()
    )


def test_merge_handles_out_of_order_interrupted_and_replayed_batches(
    spark, data, store
):
    matches_df, updates_df = read_sources(
        spark, data.path, "match_results", "result_updates"
    )
    maintenance.load_matches(store, matches_df)
    maintenance.merge_updates(store, updates_df.filter("sent_at >= '2025-02-01'"))
    with pytest.raises(InterruptedError):
        maintenance.merge_updates(FaultInjectingStore(store, writes=2), updates_df)
    for _ in range(2):
        maintenance.merge_updates(store, updates_df.filter("sent_at < '2025-02-01'"))
    assert_same_rows(
        store.read(maintenance.MATCHES), data.sql(results_sql.MERGED_MATCHES)
    )
    incomplete_key_sql = f"FROM {results_sql.clean_team_names_sql('result_updates')} WHERE NOT {results_sql.HAS_COMPLETE_KEY}"
    assert_same_rows(
        store.read(maintenance.QUARANTINED_UPDATES),
        data.sql(f"SELECT DISTINCT * {incomplete_key_sql}"),
    )


def test_fully_voided_division_is_removed_from_form_table(spark, data, store):
    matches_df = read_source(spark, data.path, "match_results").filter(
        "div_code IN ('X2', 'X3')"
    )
    void_updates_df = matches_df.filter("div_code = 'X3'").selectExpr(
        "*",
        "result_id AS update_id",
        "loaded_at AS sent_at",
        "loaded_at AS received_at",
        "true AS voided",
    )
    maintenance.load_matches(store, matches_df)
    maintenance.build_form_table(store)
    maintenance.update_form_table(store, void_updates_df)
    form_df = store.read(maintenance.UPDATED_FORM_TABLE)
    assert set(to_sorted_tuples(form_df, "div_code", "touched")) == {("X2", False)}


def test_upsert_aliases_is_idempotent(spark, data, store):
    inputs = read_sources(spark, data.path, "fixture_list", "match_results", "leagues")
    alias_upkeep.initialize_aliases(
        store, read_source(spark, data.path, "team_aliases")
    )
    alias_upkeep.upsert_aliases(store, *inputs)
    initial_tables = read_all_tables(store)
    assert ("Ω",) in initial_tables[alias_upkeep.NAMES_TO_REVIEW]
    assert ("Town Cédar",) not in initial_tables[alias_upkeep.NAMES_TO_REVIEW]
    alias_upkeep.upsert_aliases(store, *inputs)
    assert read_all_tables(store) == initial_tables
