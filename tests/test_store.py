"""Test that store commits are atomic, verified and never corrupt existing data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ardoise.settings import get_shared_dir
from ardoise.sources import store as store_module
from ardoise.sources.scratch import materialize, scratch_scope
from ardoise.sources.store import (
    Append,
    Overwrite,
    Replace,
    Store,
    Upsert,
    VerificationError,
)
from ardoise.sources.tables import PHARMACIES, Table
from tests.support import write_input_file, make_df, collect_sorted_rows

LINES = Table(
    "lines", "owner string, place int, note string", key=("owner",), row_id=("place",)
)
LEGACY_LINES = Table("lines", "owner string, place int")
TOTALS = Table("totals", "owner string, place int", key=("owner",))


def rows_from_codes(*codes):
    return [{"owner": code[0], "place": int(code[1])} for code in codes]


def read_codes(store, table=LINES):
    return [
        f"{owner}{place}"
        for owner, place in collect_sorted_rows(store.read(table), "owner", "place")
    ]


@pytest.fixture
def lines(spark):
    return lambda *codes: make_df(spark, LINES, rows_from_codes(*codes))


@pytest.fixture
def open_store(spark, tmp_path):
    write_input_file(tmp_path / "data", LEGACY_LINES, rows_from_codes("a1", "a2", "b1"))
    return lambda: Store(spark, tmp_path / "data", tmp_path / "store")


def test_missing_table_reads_as_empty_but_missing_input_raises(open_store):
    store = open_store()
    assert not store.exists(TOTALS)
    assert store.read(TOTALS).columns == TOTALS.columns and store.read(TOTALS).isEmpty()
    with pytest.raises(FileNotFoundError, match="pharmacies"):
        store.read(PHARMACIES)


def test_schema_evolution_reads_new_column_as_null_for_existing_rows(open_store, lines):
    assert open_store().snapshot(LINES).missing_columns() == ["note"]
    open_store().commit(Append(LINES, lines("c1").withColumn("note", F.lit("new"))))
    assert open_store().snapshot(LINES).missing_columns() == []
    assert collect_sorted_rows(open_store().read(LINES).where("place = 1")) == [
        ("a", 1, None),
        ("b", 1, None),
        ("c", 1, "new"),
    ]


def test_changes_apply_in_order(open_store, lines):
    store = open_store()
    original_df = store.read(LINES)
    store.commit(Replace(LINES, lines("a7"), keys=lines("a0")))
    assert read_codes(store) == ["a7", "b1"]
    store.commit(Replace(LINES, lines(), keys=lines("b0")))
    assert read_codes(store) == ["a7"]
    store.commit(Append(LINES, lines("a8", "b8", "c8")))
    store.commit(Upsert(LINES, lines("c9")))
    assert read_codes(open_store()) == ["a7", "a8", "b8", "c9"]
    store.commit(Overwrite(LINES, lines()))
    assert read_codes(open_store()) == []
    assert original_df.count() == 3


def test_failed_commit_leaves_no_partial_writes_visible(open_store, lines):
    failing_df = lines("a1").withColumn(
        "place", F.raise_error(F.lit("made-up failure"))
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        open_store().commit(Upsert(LINES, lines("a9")), Upsert(TOTALS, failing_df))
    assert read_codes(open_store()) == ["a1", "a2", "b1"]
    open_store().commit(Upsert(LINES, lines("a8")), Upsert(TOTALS, lines("a8")))
    assert (read_codes(open_store()), read_codes(open_store(), TOTALS)) == (
        ["a8", "b1"],
        ["a8"],
    )


def test_stale_writer_fails_on_commit_conflict(open_store, lines):
    stale_writer = open_store()
    other_writer = open_store()
    other_writer.commit(Upsert(LINES, lines("a8")))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Upsert(LINES, lines("a9")))
    assert read_codes(open_store()) == ["a8", "b1"]


def test_rows_failing_write_verification_are_not_committed(
    open_store, lines, monkeypatch
):
    store = open_store()
    monkeypatch.setattr(store, "_scan", lambda schema, folders: lines("a8"))
    with pytest.raises(VerificationError):
        store.commit(Upsert(LINES, lines("a9")))
    assert open_store().version == 0


def test_many_changes_log_compaction_hint_and_compact_into_one(
    open_store, lines, monkeypatch, caplog
):
    monkeypatch.setattr(store_module, "MANY_CHANGES", 2)
    store = open_store()
    store.commit(Upsert(LINES, lines("a8")))
    store.commit(Upsert(LINES, lines("c9")))
    assert caplog.text.count("compact_table on lines") == 1
    store.compact(LINES)
    assert read_codes(open_store()) == ["a8", "b1", "c9"]
    assert len({Path(path).parent for path in store.read(LINES).inputFiles()}) == 1


def test_compacted_table_can_seed_new_store(spark, open_store, lines, tmp_path):
    store = open_store()
    store.compact(LINES)
    compacted_dir = Path(urlparse(store.read(LINES).inputFiles()[0]).path).parent
    (tmp_path / "lines.parquet").symlink_to(compacted_dir)
    new_store = Store(spark, tmp_path, tmp_path / "successor")
    new_store.commit(Upsert(LINES, lines("a9")))
    assert read_codes(new_store) == ["a9", "b1"]


def test_scratch_files_are_written_to_shared_dir_and_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(get_shared_dir(spark)).path
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
