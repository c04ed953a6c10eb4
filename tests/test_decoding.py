"""Test PDF word extraction and ledger loading with synthetic valid and corrupt statements."""

import gc
import tracemalloc
import zlib
from datetime import datetime

import pyarrow as pa
import pytest

from ardoise.operators.statements import ParsedStatements
from ardoise.plans.decoding import FAILED_FILES, pdf_statement_load, pdf_word_extraction
from ardoise.plans.statements import BALANCE_WARNINGS
from ardoise.sources import pdf
from ardoise.sources.store import Store
from ardoise.sources.tables import LEDGER_ROWS, STATEMENT_PDFS
from tests.shop import closing_balance_line, sale_line
from tests.support import HEADER, write_input_file, collect_sorted_rows, run_sql


def make_pdf(*pages: list[str], deflate=False) -> bytes:
    """Build a PDF from a list of content streams per page, storing the pages in reverse order.

    Pages are 800 points high. At size 10, a character in font F is 5 points wide and its top is
    8 points above the baseline.
    """
    objects = [
        "<< /Type /Catalog /Pages 2 0 R >>",
        None,
        "<< /Type /Font /FirstChar 32 /Widths 4 0 R /FontDescriptor << /Descent -200 >> >>",
        f"[{' 500' * 224}]",
    ]
    kids = ""
    for streams in reversed(pages):
        first_object_no = len(objects) + 1
        for stream_bytes in (stream.encode("cp1252") for stream in streams):
            data = (zlib.compress(stream_bytes) if deflate else stream_bytes).decode(
                "latin-1"
            )
            filter_entry = "/Filter /FlateDecode" * deflate
            objects.append(
                f"<< /Length {len(data)} {filter_entry} >>\nstream\r\n{data}\nendstream"
            )
        stream_refs = " ".join(
            f"{first_object_no + i} 0 R" for i in range(len(streams))
        )
        contents = stream_refs if len(streams) == 1 else f"[{stream_refs}]"
        objects.append(f"<< /Type /Page /Contents {contents} >>")
        objects.append(f"<< /Type /Pages /Kids [{len(objects)} 0 R] >>")
        kids = f"{len(objects)} 0 R {kids}"
    objects[1] = (
        f"<</Kids [{kids}] /MediaBox [0 0 600 800] /Resources <</Font <</F 3 0 R>>>>>>"
    )

    body = "%PDF-1.4\n"
    xref_table = f"xref\n0 {len(objects) + 1}\n0000000000 65535 f \n"
    for object_no, text in enumerate(objects, 1):
        xref_table += f"{len(body):010d} 00000 n \n"
        body += f"{object_no} 0 obj\n{text}\nendobj\n"
    trailer = f"trailer\n<< /Root 1 0 R >>\nstartxref\n{len(body)}\n%%EOF\n"
    return (body + xref_table + trailer).encode("latin-1")


def statement(*lines: str) -> bytes:
    text_ops = "".join(f"0 -12 Td ({line}) Tj " for line in (HEADER, *lines))
    return make_pdf([f"BT /F 10 Tf 40 780 Td {text_ops} ET"], deflate=True)


def write_pdfs(data_dir, *files):
    columns = ("statement_id", "tenant_id", "client_key", "content")
    rows = [
        dict(zip(columns, file), fetched_at=datetime(2025, 1, file[0]))
        for file in files
    ]
    write_input_file(data_dir, STATEMENT_PDFS, rows)


def test_extracts_words_by_character_position_and_quarantines_corrupt_files(
    spark, tmp_path
):
    first_page = [
        r"""BT /F 10 Tf % the lower line comes first, and in pieces
            10 680 Td (ab) Tj 13 0 Td (cd) Tj 13.01 0 Td (e) Tj""",
        r"""[(f) -300 (g) -301 <68 E9 8> () 500] TJ
            1 0 0 1 10 700.5 Tm (\(a\) (b)\240\351\t\\c\
d) Tj ET""",
    ]
    # The Q operator ends the scaling. Vertical bands merge transitively: 103 links 100 and 106.
    last_page = """BT /F 10 Tf ET q 0.5 0 0 -0.5 0 800 cm 0.9 g 1 2 3 4 re f
        BT /F 2 Tf 20 0 0 -20 20 100 Tm (big) Tj ET Q
        BT 30 692 Td (z) Tj -5 -3 Td (y) Tj -5 -3 Td (x) Tj 0 -3.01 Td (w) Tj ET"""
    valid_pdf = make_pdf(first_page, [], [last_page])
    deflated_pdf = make_pdf(first_page, deflate=True)
    corrupt_offset = deflated_pdf.index(b"stream") + 20
    invalid_pdfs = [
        None,
        valid_pdf[:999],
        valid_pdf[:-40],
        valid_pdf.replace(b"10 680 Td", bytes(9)),
        deflated_pdf[:corrupt_offset] + bytes(9) + deflated_pdf[corrupt_offset + 9 :],
        b"<html>" * 200,
    ]
    invalid_rows = ((i, 1, "1", content) for i, content in enumerate(invalid_pdfs, 2))
    write_pdfs(tmp_path, *[(1, 1, "1", valid_pdf)] * 2, *invalid_rows)
    job_args = (spark, str(tmp_path), str(tmp_path / "store"))
    assert collect_sorted_rows(pdf_word_extraction(*job_args)) == [
        *(
            (1, 1, i, word, 91.5)
            for i, word in enumerate(["(a)", "(b)", "é", "\\cd"], 1)
        ),
        *((1, 1, i, word, 112) for i, word in enumerate(["abcd", "efg", "hé€"], 5)),
        (1, 3, 1, "big", 34),
        (1, 3, 2, "xyz", 100),
        (1, 3, 3, "w", 109.01),
    ]
    expected_statuses = ["no_file", "too_small", *["unreadable"] * 4]
    failed_df = Store(*job_args).read(FAILED_FILES)
    assert collect_sorted_rows(failed_df, "statement_id", "status") == list(
        enumerate(expected_statuses, 2)
    )


def test_failed_files_leave_customer_account_unchanged(shop):
    write_pdfs(
        shop.data,
        (1, 1, "1", statement(sale_line(9), closing_balance_line(9))),
        (2, 1, "1", statement(sale_line(2), sale_line(3))),
        (3, 1, "1", None),
        (4, 1, "2", None),
        (5, 1, "2", statement(sale_line(4))[:-9]),
        (6, 2, "1", statement(closing_balance_line(7))),
    )
    ledgers = []
    for _ in range(2):
        assert collect_sorted_rows(pdf_statement_load(*shop.places)) == [
            (1, "Ana", 2, "posted", 2, 5, 5, 1),
            (1, "Bo", 5, "unreadable", 1, 1, 1, 1),
            (2, "Cy", 6, "emptied", 0, 0, None, 7),
        ]
        ledgers.append(shop.rows(LEDGER_ROWS))
    assert ledgers[0] == ledgers[1] and shop.rows(BALANCE_WARNINGS, "statement_id") == [
        (6,)
    ]


def test_loads_statements_from_tenant_landing_dir(shop, tmp_path):
    files = {
        "1/1_20.pdf": statement(sale_line(5)),
        "1/1_3.pdf": statement(),
        "2/2_0.pdf": make_pdf([]),
    }
    for name, content in files.items():
        (path := tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    with pytest.raises(ValueError, match="whose"):
        pdf_statement_load(*shop.places, landing_dir=str(tmp_path / "landed"))
    report_df = pdf_statement_load(
        *shop.places, tenant_id=1, landing_dir=str(tmp_path / "landed")
    )
    outcomes = collect_sorted_rows(report_df, "nom", "outcome", "total_sum")
    assert outcomes == [("Ana", "posted", 5), ("Bo", "emptied", 0)]


def test_sample_pdfs_fail_only_when_corrupt_and_mostly_reconcile(
    spark, data_root, tmp_path
):
    job_args = (spark, str(data_root / "sf0.01"), str(tmp_path))
    statements = ParsedStatements(pdf_word_extraction(*job_args))
    corrupt_files_sql = r"""
        SELECT DISTINCT statement_id FROM statement_pdfs
        WHERE content IS NULL OR content::TEXT NOT LIKE '%EOF\x0A'
           OR contains(content::TEXT, repeat('\x00', 20))
    """
    failed_rows = collect_sorted_rows(
        Store(*job_args).read(FAILED_FILES), "statement_id"
    )
    assert [statement_id for (statement_id,) in failed_rows] == sorted(
        run_sql(job_args[1], corrupt_files_sql)[0].to_pylist()
    )
    # An uneven baseline splits a line in two, and a statement with such a line cannot reconcile.
    fully_parsed_df = statements.reconciliation.where("rejected_count = 0")
    status_counts = dict(fully_parsed_df.groupBy("status").count().collect())
    assert status_counts["balanced"] > 4 * status_counts.get("unbalanced", 0)


def test_parser_does_not_keep_full_batch_or_parsed_files_in_memory():
    fonts = [{"name": "/F", "descent": -200.0, "widths": [500.0] * 256}]
    page = {
        "statement_id": 1,
        "page_no": 1,
        "height": 800.0,
        "content": b"",
        "fonts": fonts,
    }
    batch = pa.RecordBatch.from_pylist([page] * 1000)
    content = statement(sale_line(1))
    gc.disable()
    tracemalloc.start()
    try:
        assert not list(
            pdf._parse_batches(pdf._parse_page_strings, pa.schema([]), iter([batch]))
        )
        assert sum(len(list(pdf._parse_pages(content))) for _ in range(200)) == 200
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak_bytes < 1_000_000
