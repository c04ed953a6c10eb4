"""Unique row id allocation across concurrent jobs."""

from pyspark.sql import functions as F

from ardoise.sources.files import SequentialJsonLog
from ardoise.sources.store import Store
from ardoise.sources.tables import Table


def claim_ids(store: Store, table: Table, count: int) -> int:
    """Reserve ``count`` consecutive row ids for a table and return the id preceding the range.

    The first claim starts after the table's maximum id. Each claim is a small file that only one
    job can create, so concurrent jobs get disjoint ranges. Ids claimed by a failed job are never
    reused.
    """
    claim_log = SequentialJsonLog(store.spark, f"{store.root}/_row_ids/{table.name}")
    while count:
        if last_entry_no := claim_log.last():
            high_water_mark = claim_log.read(last_entry_no)
        else:
            high_water_mark = (
                store.snapshot(table).rows().agg(F.max("row_id")).first()[0] or 0
            )
        if claim_log.create(last_entry_no + 1, high_water_mark + count):
            return high_water_mark
    return 0
