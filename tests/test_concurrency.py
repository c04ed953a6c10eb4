"""Tests that jobs for different pharmacies share a store without blocking or overwriting each other."""

from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from ardoise.plans import concurrent, refresh
from ardoise.sources.files import SequentialJsonLog
from ardoise.sources.pharmacies import ALL_PHARMACIES, Pharmacies
from ardoise.sources.row_ids import claim_ids
from ardoise.sources.store import Overwrite, Store, Upsert, run_concurrently
from ardoise.sources.tables import CLOSING_BALANCES, LEDGER_ROWS, LISTING_PAGES
from tests.shop import closing_balance_line, sale_line
from tests.support import write_input_file, make_df, money, collect_sorted_rows


def test_scope_overlap_matches_intersection_of_filtered_ids(spark):
    scopes = [Pharmacies(ids) for ids in [(), (3,), (-4, 10)]] + [ALL_PHARMACIES]
    scopes += [
        Pharmacies((remainder,), modulus)
        for modulus in (2, 3, 4, 6)
        for remainder in (0, 1)
    ]
    agg_exprs = (
        F.collect_set(F.when(scope.condition(), F.col("tenant_id"))) for scope in scopes
    )
    ids_by_scope = dict(
        zip(scopes, spark.range(-20, 20).toDF("tenant_id").agg(*agg_exprs).first())
    )
    for left, right in product(scopes, repeat=2):
        assert left.overlaps(right) == bool(
            set(ids_by_scope[left]) & set(ids_by_scope[right])
        )


def test_exactly_one_concurrent_writer_creates_each_log_entry(spark, tmp_path):
    log = SequentialJsonLog(spark, str(tmp_path))
    for seq_no in range(1, 6):
        created = run_concurrently(spark, partial(log.create, seq_no), range(8))
        assert (
            sum(created) == 1
            and log.read(seq_no) == created.index(True)
            and log.last() == seq_no
        )


def test_concurrent_id_reservations_do_not_overlap(spark, shop):
    def reserve_ids(count):
        offset = claim_ids(Store(*shop.places), LEDGER_ROWS, count)
        return list(range(offset + 1, offset + count + 1))

    assert sorted(sum(run_concurrently(spark, reserve_ids, range(6)), [])) == list(
        range(3, 18)
    )


def test_commits_conflict_only_for_the_same_pharmacy(spark, shop):
    def upsert_balance(store, tenant_id, nom, solde):
        row = {"tenant_id": tenant_id, "nom": nom, "solde": money(solde)}
        store.commit(Upsert(CLOSING_BALANCES, make_df(spark, CLOSING_BALANCES, [row])))

    tenant1_store, tenant2_store, conflicting_store, global_store = (
        Store(*shop.places, scope) for scope in (1, 2, 1, None)
    )
    upsert_balance(tenant1_store, 1, "Ana", 5)
    upsert_balance(tenant2_store, 2, "Cy", 6)
    upsert_balance(tenant2_store, 2, "Cy", 7)
    upsert_balance(tenant1_store, 1, "Ana", 8)
    for stale_store in (conflicting_store, global_store):
        with pytest.raises(FileExistsError):
            upsert_balance(stale_store, 1, "Bo", 9)
    with pytest.raises(ValueError, match="all pharmacies"):
        tenant1_store.commit(
            Overwrite(CLOSING_BALANCES, tenant1_store.read(CLOSING_BALANCES))
        )
    assert shop.balances()[1] == [("Ana", 8), ("Bo", 1), ("Cy", 7)]


def test_crashed_job_publishes_nothing_and_does_not_block_other_jobs(
    spark, shop, monkeypatch
):
    write_input_file(shop.data, LISTING_PAGES, [])
    shop.download(1, "1", 1, sale_line(5), sale_line(6), closing_balance_line(11))
    shop.download(2, "1", 1, sale_line(7), closing_balance_line(7), tenant_id=2)
    shop.publish()

    def run_refresh(store):
        try:
            refresh.refresh_directories_and_ledgers(store)
        except ConnectionError:
            return "crashed"

    def crash_before_ledger_commit(staged_changes):
        if any(change.table is LEDGER_ROWS for change, *_ in staged_changes):
            raise ConnectionError("made-up crash")
        return Store._publish(failing_store, staged_changes)

    failing_store = Store(*shop.places, 1)
    healthy_store = Store(*shop.places, 2)
    monkeypatch.setattr(failing_store, "_publish", crash_before_ledger_commit)
    assert run_concurrently(spark, run_refresh, [failing_store, healthy_store]) == [
        "crashed",
        None,
    ]
    assert shop.published(LEDGER_ROWS, "nom", "solde") == [
        ("Ana", 1),
        ("Bo", 1),
        ("Cy", 7),
    ]

    editions_before = shop.editions()
    summary_df = concurrent.concurrent_refresh(*shop.places, job_no=1, jobs=2)
    assert collect_sorted_rows(summary_df) == [(1, 2, 3, 2, 12, 12)]
    assert {tenant_id for tenant_id, *_ in shop.editions() - editions_before} == {1}
    assert len(set(shop.published(LEDGER_ROWS, "row_id"))) == 4
