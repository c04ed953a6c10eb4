"""Tests that expensive steps run once and only on rows that need them. All data is synthetic."""

from datetime import date

import pytest

from ardoise.operators import history as stitching
from ardoise.operators.lines import group_words_into_lines
from ardoise.operators.statements import ParsedStatements
from ardoise.plans import history
from ardoise.sources.tables import DIRECTORY_LISTING, LEDGER_ROWS, STATEMENT_WORDS
from tests.shop import sale_line
from tests.support import (
    HEADER,
    write_input_file,
    make_df,
    measured,
    money,
    collect_sorted_rows,
    session_with,
    make_word_rows,
)


def test_lines_are_shuffled_once_when_words_are_duplicated_and_split_across_partitions(
    strained,
):
    words = make_word_rows(1, ["a b c d", "e f"], ["g"])
    chunk_dfs = [
        make_df(strained, STATEMENT_WORDS, chunk)
        for chunk in (words[::-2], words[:5], words[3:])
    ]
    words_df = chunk_dfs[0].union(chunk_dfs[1]).union(chunk_dfs[2])
    lines = collect_sorted_rows(
        group_words_into_lines(words_df), "page_no", "line_text", "word_count"
    )
    assert lines == [(1, "a b c d", 4), (1, "e f", 2), (2, "g", 1)]
    with measured(strained, "shuffle records written") as nodes:
        ParsedStatements(words_df)
    # Lines are partitioned by block only, which is what the per-block window functions require.
    assert nodes and not any("page_no" in description for description, _ in nodes)


def test_day_ownership_is_resolved_only_for_overlapping_statements(shop, monkeypatch):
    def spy_day_owners(days_df, periods_df):
        overlapping_ids.extend(collect_sorted_rows(periods_df, "statement_id"))
        return original_day_owners(days_df, periods_df)

    overlapping_ids = []
    original_day_owners = stitching._day_owners
    monkeypatch.setattr(stitching, "_day_owners", spy_day_owners)
    period = {"start_date": date(2024, 1, 1), "end_date": date(2025, 1, 1)}
    for statement_id, client_key in enumerate("112", 1):
        shop.download(
            statement_id, client_key, statement_id, sale_line(statement_id), **period
        )
    stitched_df = history.stitched_ledger(*shop.places)
    assert collect_sorted_rows(stitched_df, "client_key", "statement_id", "solde") == [
        ("1", 2, 2),
        ("2", 3, 3),
    ]
    assert overlapping_ids == [(1,), (2,)]


def test_filters_do_not_reparse_transactions(spark):
    words_df = make_df(
        spark,
        STATEMENT_WORDS,
        make_word_rows(1, ["Title", HEADER, sale_line(5), "2025-01-01 ?"]),
    )
    with measured(spark, "number of output rows") as nodes:
        statements = ParsedStatements(words_df)
    filters = [
        description for description, _ in nodes if description.startswith("Filter")
    ]
    assert filters and not any(
        "regexp_replace" in description for description in filters
    )
    assert collect_sorted_rows(statements.movements, "line_no", "total") == [(3, 5)]
    assert collect_sorted_rows(statements.rejected, "line_no") == [(4,)]


@pytest.mark.alone
def test_key_migration_shuffles_ledger_once(spark, shop):
    base_row = {
        "tenant_id": 1,
        "nom": "Ana",
        "date_text": "2020-01-01",
        "libelle": "Vente",
    }
    base_row |= {"total": money(1), "solde": money(1)}
    write_input_file(
        shop.data, LEDGER_ROWS, [base_row | {"row_id": i} for i in range(10, 3010)]
    )
    write_input_file(shop.data, DIRECTORY_LISTING, [])
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(session, "shuffle records written") as nodes:
        accounts_df = history.account_key_migration(session, *shop.places[1:])
    assert sum(count for _, count in nodes) < 2 * 3000
    assert ("Ana", "moved", 3001) in collect_sorted_rows(
        accounts_df, "nom", "status", "ledger_count"
    )
