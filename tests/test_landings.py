"""Test that late-arriving words and log rows correct the ledger and reconciliation findings."""

import pytest
from pyspark.sql import functions as F

from ardoise.functions.dates import seconds_interval
from ardoise.plans.statements import BALANCE_WARNINGS
from ardoise.sources.store import Store
from ardoise.sources.tables import STATEMENT_WORDS
from ardoise.streaming.landings import (
    LandingState,
    stream_landing_reconcile,
    stream_post_and_publish,
)
from ardoise.streaming.watchdog import watch_landings
from ardoise.upkeep import compact_table
from tests.shop import closing_balance_line, sale_line
from tests.support import (
    HEADER,
    write_input_file,
    measured,
    collect_sorted_rows,
    session_with,
    make_word_rows,
)


def write_words(shop, *word_lists):
    write_input_file(shop.data, STATEMENT_WORDS, sum(word_lists, []))


def test_late_page_corrects_earlier_rows_and_retracts_wrong_closing_balance(shop):
    # Di has no closing balance yet. Bo has one from an older statement.
    shop.add_customer("Di", "3")
    shop.register()
    shop.download(4, "2", 1, sale_line(8), closing_balance_line(8))
    for statement_id in (1, 2, 3):
        shop.log(statement_id, str(statement_id), 2)
    last_pages = [
        make_word_rows(i, [], [HEADER, sale_line(3), closing_balance_line(4)])
        for i in (1, 2, 3)
    ]
    write_words(shop, *last_pages)

    def post_and_collect_balances():
        return collect_sorted_rows(
            stream_post_and_publish(*shop.places), "nom", "seq", "solde"
        )

    unchanged_rows = [("Cy", 0, 1), ("Cy", 1, 1)]
    incorrect_rows = [
        (nom, seq, 4 - seq) for nom in ("Ana", "Bo", "Di") for seq in (0, 1)
    ]
    assert post_and_collect_balances() == sorted(incorrect_rows + unchanged_rows)
    assert len(shop.rows(BALANCE_WARNINGS)) == 3
    editions_before = shop.editions()

    # The late first page ends each statement with a closing balance line that has no amount.
    first_page = ["Solde initial : 10,00", HEADER, sale_line(2), "Solde final :"]
    write_words(shop, *(make_word_rows(i, first_page) for i in (1, 2, 3)))
    corrected_rows = [
        ("Ana", 0, 1),
        ("Ana", 1, 12),
        ("Bo", 0, 8),
        ("Bo", 1, 12),
        ("Di", 1, 12),
    ]
    assert post_and_collect_balances() == sorted(corrected_rows + unchanged_rows)
    assert shop.rows(BALANCE_WARNINGS) == []
    assert {edition[:2] for edition in shop.editions() - editions_before} == {
        (1, "ledger_rows"),
        (1, "closing_balances"),
    }

    version = Store(*shop.places).version
    write_words(shop, *last_pages)
    shop.log(1, "1", 2)
    stream_post_and_publish(*shop.places)
    assert Store(*shop.places).version == version


@pytest.mark.alone
def test_late_rows_update_and_retract_findings(spark, shop):
    # The stream must handle its state storage even if the session uses the in-memory provider.
    in_memory_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    session = session_with(
        spark, {"spark.sql.streaming.stateStore.providerClass": in_memory_provider}
    )

    def reconcile_and_collect_findings():
        findings_df = stream_landing_reconcile(session, *shop.places[1:])
        return collect_sorted_rows(findings_df.drop("tenant_id", "client_key"))

    page_300_words = [
        word | {"page_no": 300} for word in make_word_rows(2, [" ".join("w" * 130)])
    ]
    shop.log(1, "1", 1)
    shop.log(2, "2", 1)
    write_words(
        shop,
        make_word_rows(2, [], ["a b"]),
        page_300_words,
        page_300_words,
        make_word_rows(3, ["c"]),
        make_word_rows(4, ["d"]),
    )
    assert reconcile_and_collect_findings() == [
        (1, "Ana", "no_words", 0, 0, 1),
        (2, "Bo", "lost_pages", 132, 298, 1),
        (3, None, "unlogged", 1, 0, 0),
        (4, None, "unlogged", 1, 0, 0),
    ]

    # The tables written by the stream can be compacted between runs.
    assert compact_table(*shop.places, table="landing_reconcile_log").count() == 2
    assert compact_table(*shop.places, table="landing_reconcile_blocks").count() == 4

    write_words(shop, make_word_rows(1, ["e"]), make_word_rows(2, ["f"], ["a b"]))
    shop.log(3, "1", 5, size_bytes=999)
    shop.log(4, "2", 5)
    assert reconcile_and_collect_findings() == [
        (2, None, "lost_pages", 133, 297, 0),
        (3, None, "not_usable", 1, 0, 0),
    ]

    landing_state = LandingState(Store(*shop.places), "landing_reconcile")
    words_df = landing_state.files_of(spark.range(3, 5).toDF("statement_id"))
    with measured(spark, "number of files read") as node_metrics:
        assert {row.statement_id for row in words_df.collect()} == {2, 3, 4}
    assert [num_files for _, num_files in node_metrics] == [1]


def test_watchdog_alerts_after_timeout_and_flags_late_matches(shop):
    def collect_alarms_after(minutes):
        now = F.current_timestamp() + seconds_interval(60 * minutes)
        return collect_sorted_rows(
            watch_landings(Store(*shop.places), now), "statement_id", "alarm"
        )

    for statement_id in (1, 2, 3):
        shop.log(statement_id, "1", 1)
    shop.log(4, "1", 1, http_status=500)
    write_words(shop, make_word_rows(1, ["a b"]), make_word_rows(5, ["c"]))
    assert collect_alarms_after(0) == []
    write_words(shop, make_word_rows(2, ["d"]))
    assert collect_alarms_after(10) == []
    assert collect_alarms_after(40) == [(3, "no_words"), (5, "unlogged")]

    write_words(
        shop, make_word_rows(1, [], ["a second page"]), make_word_rows(3, ["e"])
    )
    collect_alarms_after(41)
    assert collect_alarms_after(60) == [(3, "late"), (5, "unlogged")]
