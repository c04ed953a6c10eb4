"""Test the statement parsing rules on handwritten lines. All statements are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ardoise.operators.accounts import compute_account_summary
from ardoise.operators.lines import assemble_lines
from ardoise.operators.statements import ParsedStatements
from ardoise.sources.tables import STATEMENT_WORDS
from tests.support import HEADER, make_df, money, collect_sorted_rows, make_word_rows

SALE = "2024-01-02 - Vente 10,00 10,00"

# Maps each movement line to its expected (label, amount, balance) or rejection reason.
LINE_CASES = {
    "2024-03-27 - Paiement vente 52,10 -2 417,30": ("Paiement vente", 52.10, -2417.30),
    "2024-03-27 - Paiement vente 52,10 -2 417,3": "no_match",
    "2024-03-27 - Vente 1 234,56 2 417,30": ("Vente 1", 234.56, 2417.30),
    "2024-03-27 - Vente 1234,56 2,00": "no_match",
    "2024-03-27 - Vente 52,10 2.417,30": "bad_balance",
    "2024-03-27 - Vente 52,10 2\xa0417,30": "bad_balance",
    "2024-03-27 - Vente 52,10 1 000 000 000 000 000,00": "bad_balance",
    "2024-03-27 - Vente 52,10 2417,30": "no_match",
    "2024-03-27 10,00 20,00": "no_match",
    "2024-03-27  10,00 20,00": ("", 10, 20),
    "2024-03-27 - 10,00 20,00": ("-", 10, 20),
    "2024-03-27 - - A -10.00 20.00": ("- A", -10, 20),
    "2024-03-27 -\tA 10,00 20,00": ("-\tA", 10, 20),
    "\xa02024-03-27\tA 10,00 20,00\t30,00 ": ("A 10,00", 20, 30),
    "2024-03-270 A 10,00 20,00": "no_match",
    "2024-03-27 A ١٠,٠٠ 20,00": "no_match",
    "2024-03-27 A" + "\t" * 50_000 + "B": "no_match",
    "2024-03-27 " + "x" * 50_000 + " 1,00 2,00": ("x" * 50_000, 1, 2),
}

STATED_BALANCE_CASES = {
    "2 417,30": 2417.30,
    "-2 417,30": 2417.30,
    "2.417,30": 2.42,
    "0,005": 0.01,
    "12 345 678,90": 345678.90,
    "au 01/01/2017 100,00": 2017100,
    "au 2017-01-01 : 100,00": 100,
    "999999999999999,99": "999999999999999.99",
    "1000000000000000,00": None,
    "2,417.30": None,
    "0": None,
}

# Each case pairs a statement's lines with the expected (header line number, closing line number,
# opening balance, closing balance, movement line numbers).
SECTION_CASES = {
    "no header": (
        ["Solde initial 1,00", SALE, "Solde final 2,00"],
        (None, 3, 1, 2, []),
    ),
    "repeated header": (
        [HEADER, SALE, HEADER.upper(), SALE],
        (1, None, 0, None, [2, 4]),
    ),
    "movement before header": ([SALE, HEADER, SALE], (2, None, 0, None, [3])),
    "closing before header": (["Solde final 2,00", HEADER, SALE], (None, 1, 0, 2, [])),
    "last readable opening wins": (
        ["Solde initial 1,00", HEADER, SALE, "Solde initial 3,00", "Solde initial ?"],
        (2, None, 3, None, [3]),
    ),
    "opening after closing": (
        ["Solde initial 1,00", "Solde final 2,00", "Solde initial 3,00"],
        (None, 2, 1, 2, []),
    ),
    "opening on the closing line": (
        ["solde initial, solde final 4,00"],
        (None, 1, 4, 4, []),
    ),
    "header that ends like a closing": (
        [f"{HEADER} final", SALE],
        (1, None, 0, None, [2]),
    ),
    "first closing has no number": (
        [HEADER, "SOLDE FINAL", SALE, "Solde final 2,00"],
        (1, 2, 0, None, []),
    ),
}

# A statement that exercises every rule. Maps each line to its expected (signed total,
# suppressed flag, running balance), or None if it produces no ledger row.
WORKED_EXAMPLE = {
    "Releve client": None,
    "Solde initial : 100,00": None,
    HEADER: None,
    "2024-01-02 - Vente 101 120,00 220,00": (120, False, 220),
    "2024-01-02 - Paiement vente 101 -50,00 170,00": (-50, False, 170),
    "2024-01-03 - Vente 102 30,00 200,00": (30, False, 200),
    "2024-01-03 - Retour 102 -30,00 170,00": (-30, False, 170),
    "2024-01-03 - Paiement vente 102 -30,00 170,00": (-30, True, 170),
    HEADER.upper(): None,
    "2024-01-04 - Paiement vente 103 -15,00 170,00": (-15, True, 170),
    "2024-01-04 - Paiement vente 104 -25,00 170,00": (-25, True, 170),
    "2024-01-04 - Retour 105 -40,00 130,00": (-40, False, 130),
    "2024-01-05 - Avoir vente 106 -10,00 120,00": (-10, False, 120),
    "2024-01-05 - Paiement avoir 107 -12,50 120,00": (-12.5, True, 120),
    "2024-01-06 - Facture 108 -8,00 128,00": (8, False, 128),
    "Solde final : 128,00": None,
    "2024-01-07 - Vente 109 1,00 129,00": None,
}


def maybe_money(value):
    return None if value is None else money(value)


@pytest.fixture(params=["spark", "strained", "huge"])
def read(request):
    """Return a function that parses statements given as lists of lines, with IDs starting at 0.

    In sessions with a tiny block size, each line is put on its own page, and so in its own block.
    """
    session = request.getfixturevalue(request.param)
    single_page = request.param == "spark"

    def parse_statements(statements):
        words = [
            word
            for statement_id, lines in enumerate(statements)
            for word in make_word_rows(
                statement_id, *([lines] if single_page else [[line] for line in lines])
            )
        ]
        return ParsedStatements(make_df(session, STATEMENT_WORDS, words))

    return parse_statements


def test_each_dated_line_is_parsed_or_rejected(read):
    statements = read([HEADER, line] for line in LINE_CASES)
    columns = ["libelle", "raw_total", "printed_balance"]
    parsed = collect_sorted_rows(statements.movements, "statement_id", *columns)
    rejected = collect_sorted_rows(statements.rejected, "statement_id", "reason")
    expected = list(enumerate(LINE_CASES.values()))
    assert rejected == [
        (i, reason) for i, reason in expected if isinstance(reason, str)
    ]
    assert parsed == [
        (i, row[0], money(row[1]), money(row[2]))
        for i, row in expected
        if isinstance(row, tuple)
    ]


def test_parses_stated_balances(read):
    bounds_df = read([f"Solde final {text}"] for text in STATED_BALANCE_CASES).bounds
    assert collect_sorted_rows(bounds_df, "statement_id", "closing") == list(
        enumerate(map(maybe_money, STATED_BALANCE_CASES.values()))
    )


def test_detects_section_boundaries(read):
    statements = read(lines for lines, _ in SECTION_CASES.values())
    movements = collect_sorted_rows(statements.movements, "statement_id", "line_no")
    actual = {
        case: (
            *bounds[1:],
            [
                line_no
                for statement_id, line_no in movements
                if statement_id == bounds[0]
            ],
        )
        for case, bounds in zip(
            SECTION_CASES, collect_sorted_rows(statements.bounds), strict=True
        )
    }
    assert actual == {case: expected for case, (_, expected) in SECTION_CASES.items()}


def test_worked_example(read):
    statements = read([list(WORKED_EXAMPLE)])
    assert collect_sorted_rows(
        statements.ledger, "line_no", "total", "suppressed", "solde"
    ) == [
        (line_no, *row) for line_no, row in enumerate(WORKED_EXAMPLE.values(), 1) if row
    ]
    assert collect_sorted_rows(statements.reconciliation, "row_count", "status") == [
        (11, "balanced")
    ]

    ledger_df = statements.ledger.withColumns(
        {"tenant_id": F.lit(1), "nom": F.lit("A"), "row_id": F.col("seq")}
    )
    assert collect_sorted_rows(compute_account_summary(ledger_df)) == [
        (1, "A", 11, 100, 140, -132.5, -22.5, -70, 128)
    ]


def test_one_cent_tolerance_applies_to_reconciliation_but_not_offsetting(read):
    same_day_movements = [
        "Paiement 10,00",
        "Paiement 10,00",
        "Retour 20,01",
        "Avoir 20,00",
        "Vente 100,01",
    ]
    lines = [
        HEADER,
        *(f"2024-02-30 - {movement} 0,00" for movement in same_day_movements),
    ]
    statements = read(
        [*lines, f"Solde final {closing}"] for closing in ("40,01", "40,02")
    )
    assert collect_sorted_rows(
        statements.reconciliation, "closing_computed", "status"
    ) == [
        (40, "balanced"),
        (40, "unbalanced"),
    ]


def test_invalid_dates_parse_to_null_and_keep_raw_text(read):
    expected_dates = {
        "0000-01-01": None,
        "2023-02-29": None,
        "2024-02-29": date(2024, 2, 29),
    }
    movements_df = read(
        [[HEADER, *(f"{date_text} - Vente 1,00 2,00" for date_text in expected_dates)]]
    ).movements
    assert collect_sorted_rows(movements_df, "date_text", "entry_date") == list(
        expected_dates.items()
    )


def test_line_assembly_uses_half_even_rounding_and_extraction_order(spark):
    word_positions = [("b", 2.5), ("c", 3.5), ("a", 1.5), ("d", 4.5), ("e", 2.51)]
    words = [
        {
            "statement_id": 1,
            "page_no": 1,
            "word_no": word_no,
            "word": word,
            "top_pos": top,
        }
        for word_no, (word, top) in enumerate(word_positions)
    ]
    lines_df = assemble_lines(make_df(spark, STATEMENT_WORDS, words[::-1] + words))
    assert collect_sorted_rows(
        lines_df, "line_no", "line_top", "line_text", "word_count"
    ) == [
        (1, 2, "b a", 2),
        (2, 3, "e", 1),
        (3, 4, "c d", 2),
    ]


def test_unselected_statements_are_excluded_from_outputs(strained):
    pages = [[HEADER, SALE], ["2024-01-03 - Vente"]]
    words_df = make_df(
        strained, STATEMENT_WORDS, make_word_rows(1, *pages) + make_word_rows(2, *pages)
    )
    statements = ParsedStatements(
        words_df, only=strained.range(2, 4).toDF("statement_id")
    )
    for df in (statements.bounds, statements.ledger, statements.rejected):
        assert collect_sorted_rows(df, "statement_id") == [(2,)]
