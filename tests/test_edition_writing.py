"""Test that an edition is written in one pass and in sorted order, using synthetic data."""

import pyarrow.parquet as pq
import pytest

from ardoise.plans import publishing
from ardoise.settings import BLOCK_ROWS
from ardoise.sources.store import Store
from ardoise.sources.tables import LEDGER_ROWS
from tests.support import write_input_file, measured, session_with
from tests.test_pooled_editions import add_pharmacies


def read_published_rows_by_file(shop):
    """Return the (tenant_id, nom, row_id) of each published ledger row, grouped by file."""
    paths = sorted(shop.store.glob("*/ledger_rows/*/*/*.parquet"))
    rows_by_file = (pq.ParquetFile(path).read().to_pylist() for path in paths)
    return [
        [(row.get("tenant_id"), row["nom"], row["row_id"]) for row in rows]
        for rows in rows_by_file
    ]


@pytest.mark.alone
@pytest.mark.parametrize("pharmacies", [3, 400])
def test_write_copies_scans_source_once(shop, pharmacies):
    add_pharmacies(shop, range(9 + pharmacies, 9, -1))
    store = Store(*shop.places)
    stale_copies = publishing.find_stale_copies(store, [LEDGER_ROWS])
    with measured(store.spark, "number of output rows") as node_metrics:
        publishing.write_copies(store, stale_copies)
    scans = [
        (node, num_rows)
        for node, num_rows in node_metrics
        if node.startswith("FileScan parquet [row_id")
    ]
    assert [num_rows for node, num_rows in scans if "edition#" not in node] == [
        pharmacies + 3
    ]
    assert all(rows == sorted(rows) for rows in read_published_rows_by_file(shop))


def test_large_tenant_is_split_across_tasks_and_stays_sorted(spark, shop):
    shop.register()
    rows = [{"tenant_id": 2, "nom": "Cy", "row_id": i} for i in range(100, 2, -1)]
    write_input_file(shop.data, LEDGER_ROWS, rows)
    split_conf = {
        BLOCK_ROWS: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    publishing.publish(
        Store(session_with(spark, split_conf), *shop.places[1:]), [LEDGER_ROWS]
    )
    rows_by_file = read_published_rows_by_file(shop)
    assert [row_id for rows in rows_by_file for *_, row_id in rows] == list(range(101))
    assert max(map(len, rows_by_file)) < 50
