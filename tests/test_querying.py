"""Tests for querying stored tables with SQL through views that are updated on every refresh."""

import pytest

from ardoise.plans import refresh
from ardoise.plans.querying import column_names, store_sql
from ardoise.sources.store import Store
from ardoise.sources.views import register_views
from ardoise.streaming.ledger import stream_product_append
from tests.shop import closing_balance_line, sale_line
from tests.support import collect_sorted_rows

BALANCES_SQL = """
    SELECT nom, max_by(movement.solde, row_id), first(closing.solde)
    FROM simple_transactions movement JOIN solde_final closing USING (tenant_id, nom)
    GROUP BY nom
"""


def test_views_reflect_completed_jobs_and_streams(spark, shop, tmp_path):
    session = spark.newSession()
    job_args = (session, *shop.places[1:])
    assert column_names(session, "solde_final") == []
    register_views(Store(*job_args))
    assert column_names(session, "solde_final") == ["nom", "solde"]
    assert column_names(session, "detailed_transactions")[:3] == [
        "nom",
        "date",
        "reference",
    ]
    assert session.table("detailed_transactions").isEmpty()

    pre_refresh_df = session.sql(BALANCES_SQL)
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(6))
    refresh.statement_refresh(*job_args, tenant_id=1)
    assert collect_sorted_rows(session.sql(BALANCES_SQL)) == [
        ("Ana", 5, 6),
        ("Bo", 1, 1),
        ("Cy", 1, 1),
    ]
    assert collect_sorted_rows(pre_refresh_df)[0] == ("Ana", 1, 1)

    shop.batch(1, 1, "soap")
    stream_product_append(*job_args[:2], str(tmp_path / "another store"))
    assert session.table("detailed_transactions").isEmpty()
    stream_product_append(*job_args)
    assert collect_sorted_rows(
        session.table("detailed_transactions"), "nom", "produit"
    ) == [("Ana", "soap")]


def test_query_reads_all_tenants_or_filters_to_one(spark, shop):
    query = "WITH named AS (SELECT nom FROM client_keys) FROM named SELECT * ORDER BY 1 DESC; "
    assert store_sql(*shop.places, query=query).collect() == [
        ("Cy",),
        ("Bo",),
        ("Ana",),
    ]
    assert collect_sorted_rows(
        store_sql(*shop.places, query=f"{BALANCES_SQL} -- {{x}}", tenant_id=2)
    ) == [("Cy", 1, 1)]


@pytest.mark.parametrize(
    "query", ["DROP VIEW client_keys", "SELECT * FROM no_such_table", ""]
)
def test_rejects_ddl_and_invalid_queries(shop, query):
    with pytest.raises(ValueError, match="cannot answer"):
        store_sql(*shop.places, query=query)
