"""Test that each task groups its words into lines with a single sort, using synthetic data."""

from ardoise.operators.lines import _collect_line_fragments
from ardoise.sources.tables import STATEMENT_WORDS


def test_line_fragments_are_sorted_and_deduplicated_including_nulls(spark):
    rows = [
        (2, 1, 0, "z", 5.0),
        (1, 1, 7, "b", 9.2),
        (1, 1, 3, "a", 8.8),
        (1, 1, 7, None, 9.0),
    ]
    rows += [(1, 1, None, "c", 9.0), (1, 1, 9, "top", 1.0), (1, None, 1, "y", None)]
    words_df = spark.createDataFrame(rows * 2, STATEMENT_WORDS.schema).coalesce(1)
    assert [
        tuple(fragment) for fragment in _collect_line_fragments(words_df).collect()
    ] == [
        (1, 1, 1, [9], ["top"]),
        (1, 1, 9, [3, 7, 7, None], ["a", "b", None, "c"]),
        (1, None, None, [1], ["y"]),
        (2, 1, 5, [0], ["z"]),
    ]
