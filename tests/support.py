"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ardoise.definitions import build_definition_sql
from ardoise.settings import BLOCK_ROWS
from ardoise.sources.tables import Table

HEADER = "Date Transaction N° Libellé Total Solde"

# Three-row blocks split nearly every key, and automatic broadcast joins are disabled.
# The time zone observes daylight saving time, which must not affect results.
STRESS_CONF = {
    BLOCK_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def session_with(spark, conf: dict[str, str]):
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


@contextmanager
def measured(spark, metric: str):
    """Yield a list that is filled on exit with (description, value) per plan node reporting the metric."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    node_metrics = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id() + 1
    yield node_metrics
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        values = status_store.executionMetrics(execution_id)
        for node in _scala_seq_to_list(status_store.planGraph(execution_id).allNodes()):
            matching_metrics = (
                m for m in _scala_seq_to_list(node.metrics()) if m.name() == metric
            )
            counts = (values.get(m.accumulatorId()) for m in matching_metrics)
            node_metrics += [
                (node.desc(), int(n.get().replace(",", "")))
                for n in counts
                if n.isDefined()
            ]


def _scala_seq_to_list(scala_sequence) -> list:
    return [scala_sequence.apply(i) for i in range(scala_sequence.size())]


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table.fields))


def make_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.fields)


def write_input_file(data_dir: Path, table: Table, rows: list[dict] | pa.Table) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(data, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def make_word_rows(statement_id: int, *pages: list[str]) -> list[dict]:
    """Build one row per word of a statement, given each page as a list of lines."""
    return [
        dict(
            statement_id=statement_id,
            page_no=page_no,
            word_no=word_no,
            word=word,
            top_pos=top,
        )
        for page_no, lines in enumerate(pages, 1)
        for word_no, (top, word) in enumerate(
            (12.0 * line_no, word)
            for line_no, line in enumerate(lines, 1)
            for word in line.split(" ")
        )
    ]


def _sort_rows(rows) -> list[tuple]:
    def floats_last_key(row):
        return sorted(
            ((isinstance(v, float), i, v is None, v) for i, v in enumerate(row))
        )

    return sorted(map(tuple, rows), key=floats_last_key)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    got, want = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert got == want, f"{got} != {want}"
    for got, want in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
                if isinstance(a, float)
                else a == b
            )
            for a, b in zip(got, want, strict=True)
        )
        assert rows_match, f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: Path) -> None:
    """Assert that the DataFrame matches the named SQL definition run against the data directory."""
    assert_same_table(df.toArrow(), run_sql(data_dir, build_definition_sql(name)))
