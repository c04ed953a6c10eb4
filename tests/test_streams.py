"""Test that streams match their SQL definitions however input is batched, ordered or replayed."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest

from ardoise.catalog import JOBS, TABLES
from ardoise.settings import STREAM_INTERVAL
from ardoise.sources import tables
from ardoise.sources.store import Store
from ardoise.streaming.directory import stream_directory_upsert
from ardoise.streaming.ledger import ACCOUNT_TOTALS, stream_account_totals
from ardoise.streaming.pages import read_stored_words, stream_page_assembly
from tests.support import (
    assert_matches_sql_definition,
    write_input_file,
    make_df,
    collect_sorted_rows,
    make_word_rows,
)

STREAM_INPUT_TABLES = {
    "stream_post_and_publish": [tables.STATEMENT_FILES, tables.STATEMENT_WORDS],
    "stream_landing_reconcile": [tables.STATEMENT_FILES, tables.STATEMENT_WORDS],
    "stream_statement_refresh": [tables.STATEMENT_FILES],
    "stream_directory_upsert": [tables.DIRECTORY_LISTING],
    "stream_page_assembly": [tables.STATEMENT_WORDS],
    "stream_product_append": [tables.PRODUCT_BATCHES],
    "stream_account_totals": [tables.LEDGER_ROWS],
    "stream_download_health": [tables.STATEMENT_FILES],
    "stream_download_sessions": [tables.STATEMENT_FILES],
    "stream_request_fulfilment": [tables.REFRESH_REQUESTS, tables.STATEMENT_FILES],
}


def run_with_a_crash(spark, name, source, folder):
    """Stream shuffled rows in three files, simulating a crash after the second is merged."""
    data_dir = folder / "data"
    store_dir = folder / "store"
    data_dir.mkdir()
    splits_by_table = {}
    for table in STREAM_INPUT_TABLES[name]:
        rows = pq.read_table(source / f"{table.name}.parquet")
        shuffled_indices = Random(table.name).sample(range(len(rows)), len(rows))
        splits_by_table[table] = [rows.take(shuffled_indices[i::3]) for i in range(3)]
        for split in splits_by_table[table][:2]:
            write_input_file(data_dir, table, split)
    for path in source.iterdir():
        if not (data_dir / path.name).exists():
            (data_dir / path.name).symlink_to(path)
    JOBS[name](spark, str(data_dir), str(store_dir), files_per_batch=1)

    # Delete the second batch's checkpoint commit files so it looks incomplete and is replayed.
    (commits_dir,) = store_dir.glob("_streams/*/commits")
    commit_files = [
        path
        for path in commits_dir.iterdir()
        if path.name.strip(".").split(".")[0] == "1"
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    for table in STREAM_INPUT_TABLES[name]:
        write_input_file(data_dir, table, splits_by_table[table][2])
    assert_matches_sql_definition(
        JOBS[name](spark, str(data_dir), str(store_dir), files_per_batch=1),
        name,
        source,
    )
    # Each batch adds a change to these tables, so all must be in the catalog to allow compaction.
    assert {
        change_dir.parent.name for change_dir in store_dir.glob("*/edition=*")
    } <= TABLES.keys()


@pytest.fixture(scope="module")
def crashed_runs(request, spark, hostile_dir, tmp_path_factory):
    """Run the selected crash tests concurrently, as one stream on small tables leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if "crashed_runs" in item.fixturenames
    ]
    make_temp_dir = tmp_path_factory.mktemp
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_with_a_crash, spark, name, hostile_dir, make_temp_dir(name)
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_handles_out_of_order_input_and_recovers_from_crash(crashed_runs, name):
    crashed_runs[name].result()


def test_late_first_page_retracts_entries_and_restores_previous_values(spark, tmp_path):
    def ingest_page(page_no, *customers):
        page_fields = {"tenant_id": 1, "crawl_id": 5, "page_no": page_no}
        listing_rows = [
            page_fields | {"row_no": row_no, "nom": nom, "url": f"/customer/{key}/"}
            for row_no, (nom, key) in enumerate(customers)
        ]
        write_input_file(tmp_path, tables.DIRECTORY_LISTING, listing_rows)
        directory_df = stream_directory_upsert(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return collect_sorted_rows(directory_df, "nom", "client_key", "crawl_id")

    write_input_file(
        tmp_path,
        tables.CUSTOMER_KEYS,
        [{"tenant_id": 1, "nom": "A", "client_key": "0"}],
    )
    assert ingest_page(2, ("A", 1), ("B", 2)) == [("A", "1", 5), ("B", "2", 5)]
    assert ingest_page(1, ("C", 1), ("D", 2)) == [
        ("A", "0", None),
        ("C", "1", 5),
        ("D", "2", 5),
    ]


def test_late_word_is_merged_into_stored_page_without_streaming_state(
    spark, tmp_path, capsys
):
    job_args = (spark, str(tmp_path), str(tmp_path / "store"))
    first_word, late_word, *other_words = make_word_rows(
        1, ["a b c", "d"]
    ) + make_word_rows(2, ["e"])
    for words in ([first_word, *other_words], [late_word, first_word]):
        write_input_file(tmp_path, tables.STATEMENT_WORDS, words)
        pages_df = stream_page_assembly(*job_args)
    assert collect_sorted_rows(pages_df) == [
        (1, 1, 4, 2, "a b c\nd"),
        (2, 1, 1, 1, "e"),
    ]
    assert not list(tmp_path.glob("store/_streams/*/state"))

    read_stored_words(
        Store(*job_args), make_df(spark, tables.STATEMENT_WORDS, [late_word])
    ).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "/statement_pages/" in node
    ]
    assert scans and all("EqualTo(statement_id,1)" in scan for scan in scans)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(STREAM_INTERVAL, "200 milliseconds")
    job_args = (session, str(tmp_path), str(tmp_path / "store"))

    def write_and_wait(row_id):
        write_input_file(
            tmp_path,
            tables.LEDGER_ROWS,
            [{"row_id": row_id, "tenant_id": 1, "nom": "A"}],
        )
        deadline = time.monotonic() + 120
        while Store(*job_args).version < row_id and time.monotonic() < deadline:
            time.sleep(0.2)
        return collect_sorted_rows(Store(*job_args).read(ACCOUNT_TOTALS), "row_count")

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(stream_account_totals, *job_args)
        try:
            assert [write_and_wait(1), write_and_wait(2)] == [[(1,)], [(2,)]]
            assert not stream_future.done()
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
