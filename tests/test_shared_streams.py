"""Test that streams and other jobs share a store without failures or lost updates."""

import pytest

from ardoise.sources.pharmacies import ALL_PHARMACIES, NO_PHARMACIES, Pharmacies
from ardoise.sources.store import (
    ConflictError,
    Replace,
    Store,
    Upsert,
    run_concurrently,
)
from ardoise.sources.tables import (
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    DIRECTORY_LISTING,
    PRODUCT_ROWS,
    STATEMENT_FILES,
)
from ardoise.streaming import runner
from ardoise.streaming.directory import stream_directory_upsert
from ardoise.streaming.landings import stream_post_and_publish
from ardoise.streaming.ledger import (
    ACCOUNT_TOTALS,
    stream_account_totals,
    stream_product_append,
    stream_statement_refresh,
)
from ardoise.streaming.monitoring import stream_download_health
from tests.shop import closing_balance_line, sale_line
from tests.support import write_input_file, make_df, money, collect_sorted_rows


def close(store, tenant_id, nom, solde):
    row = {"tenant_id": tenant_id, "nom": nom, "solde": money(solde)}
    store.commit(
        Upsert(CLOSING_BALANCES, make_df(store.spark, CLOSING_BALANCES, [row]))
    )


def ingest_crawl_page(shop, page_no, *customers):
    """Ingest one crawl page for tenant 1 and return its updated name-to-key mapping."""
    page_fields = {"tenant_id": 1, "crawl_id": 5, "page_no": page_no}
    listing_rows = [
        page_fields | {"row_no": row_no, "nom": nom, "url": f"/customer/{key}/"}
        for row_no, (nom, key) in enumerate(customers)
    ]
    write_input_file(shop.data, DIRECTORY_LISTING, listing_rows)
    directory_df = stream_directory_upsert(*shop.places).where("tenant_id = 1")
    return dict(collect_sorted_rows(directory_df, "nom", "client_key"))


def test_directory_stream_restores_entries_written_by_other_jobs(spark, shop):
    def make_keys_df(**keys):
        rows = [
            {"tenant_id": 1, "nom": nom, "client_key": key} for nom, key in keys.items()
        ]
        return make_df(spark, CUSTOMER_KEYS, rows)

    assert ingest_crawl_page(shop, 2, ("Di", 4)) == {"Ana": "1", "Bo": "2", "Di": "4"}
    # Another job updates the keys of Ana and Di, deletes Bo and inserts Eve.
    refreshed = {"Ana": "11", "Di": "14", "Eve": "15"}
    change = Replace(
        CUSTOMER_KEYS, make_keys_df(**refreshed), make_keys_df(**refreshed, Bo=None)
    )
    Store(*shop.places).commit(change)

    # Di's row is a replay and Eve's has a duplicate key, so both are ignored.
    assert ingest_crawl_page(shop, 2, ("Di", 4), ("Eve", 4)) == refreshed
    assert ingest_crawl_page(shop, 3, ("Ana", 6), ("Bo", 7)) == refreshed | {
        "Ana": "6",
        "Bo": "7",
    }
    assert ingest_crawl_page(shop, 1, ("Flo", 6), ("Gil", 7)) == refreshed | {
        "Flo": "6",
        "Gil": "7",
    }


def test_posting_stream_conflicts_only_with_jobs_for_pharmacies_in_its_batch(shop):
    shop.publish()
    same_tenant_store = Store(*shop.places, 1)
    other_tenant_store = Store(*shop.places, 2)
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(5))
    stream_post_and_publish(*shop.places)

    close(other_tenant_store, 2, "Cy", 7)
    with pytest.raises(ConflictError):
        close(same_tenant_store, 1, "Ana", 9)
    assert shop.balances()[1] == [("Ana", 5), ("Bo", 1), ("Cy", 7)]


def test_two_streams_write_to_same_pharmacy_concurrently(spark, shop):
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(5))
    shop.batch(1, 1, "Aspirin", "Gauze", solde_final=8, nom="Bo")
    streams = [stream_statement_refresh, stream_product_append]
    run_concurrently(spark, lambda stream: stream(*shop.places), streams)
    assert shop.balances() == (
        [("Ana", 5), ("Bo", 1), ("Cy", 1)],
        [("Ana", 5), ("Bo", 8), ("Cy", 1)],
    )
    assert shop.rows(PRODUCT_ROWS, "produit") == [("Aspirin",), ("Gauze",)]


def test_monitoring_streams_conflict_only_with_compaction_of_their_own_table(shop):
    job_store = Store(*shop.places)
    compaction_store = Store(*shop.places)
    shop.log(1, "1", 1)
    stream_download_health(*shop.places)
    stream_account_totals(*shop.places)

    with pytest.raises(ConflictError, match=ACCOUNT_TOTALS.name):
        compaction_store.compact(ACCOUNT_TOTALS)
    close(job_store, 1, "Ana", 9)
    assert shop.balances()[1] == [("Ana", 9), ("Bo", 1), ("Cy", 1)]
    assert len(shop.rows(ACCOUNT_TOTALS)) == 3


def test_each_micro_batch_reads_latest_commits(shop):
    store, seen_balances = Store(*shop.places), []

    def merge_batch(_batch_df):
        seen_balances.extend(
            collect_sorted_rows(store.read(CLOSING_BALANCES, 2), "solde")
        )
        close(Store(*shop.places, 2), 2, "Cy", 1 + len(seen_balances))

    for statement_id in (1, 2):
        shop.log(statement_id, "1", 1)
    runner.run_available_batches(
        store, "watch", runner.read_table_stream(store, STATEMENT_FILES, 1), merge_batch
    )
    assert seen_balances + collect_sorted_rows(
        store.read(CLOSING_BALANCES, 2), "solde"
    ) == [(1,), (2,), (3,)]


def test_conflicting_merge_is_retried_up_to_max_retries(spark, shop):
    batch_df = spark.sql("SELECT 2L AS tenant_id")
    attempts = []

    def add_ten_to_balance(store, _batch_df):
        ((solde,),) = collect_sorted_rows(store.read(CLOSING_BALANCES), "solde")
        if solde == 1:
            close(Store(*shop.places, 2), 2, "Cy", 5)
        close(store, 2, "Cy", solde + 10)

    def raise_conflict(_store, _batch_df):
        attempts.append(1)
        raise ConflictError("made up for the test")

    runner.merge_with_retry(Store(*shop.places), batch_df, add_ten_to_balance)
    assert shop.balances()[1][-1] == ("Cy", 15)
    with pytest.raises(ConflictError):
        runner.merge_with_retry(Store(*shop.places), batch_df, raise_conflict)
    assert len(attempts) == 1 + runner.MAX_RETRIES


def test_pharmacy_scope_covers_any_tenant_count_without_overlapping_other_shards(spark):
    def build_scope(tenant_count):
        tenants_df = spark.range(tenant_count).selectExpr("3 * id - 29 AS tenant_id")
        scope = Pharmacies.around(
            tenants_df.union(tenants_df).union(spark.sql("SELECT NULL"))
        )
        assert tenants_df.where(scope.condition()).count() == tenant_count
        return scope

    assert [build_scope(count) for count in (0, 2)] == [
        NO_PHARMACIES,
        Pharmacies((-29, -26)),
    ]
    large_scope = build_scope(50_000)
    assert [large_scope.overlaps(Pharmacies((job_no,), 3)) for job_no in range(3)] == [
        False,
        True,
        False,
    ]
    assert Pharmacies.around(spark.range(50_000).toDF("tenant_id")) == ALL_PHARMACIES
