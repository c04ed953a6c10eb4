"""Test that the stream deduplicates words and emits only updated blocks, using synthetic data."""

from ardoise.sources.store import Store
from ardoise.sources.tables import STATEMENT_WORDS
from ardoise.streaming.runner import read_table_stream
from ardoise.streaming.word_counts import stream_block_counts
from tests.support import write_input_file, collect_sorted_rows, make_word_rows


def test_counts_distinct_words_without_python_state_operators(spark, tmp_path):
    def ingest_and_collect_updates(*word_batches):
        for words in word_batches:
            write_input_file(tmp_path, STATEMENT_WORDS, words)
        updates = []
        block_counts_df = stream_block_counts(
            read_table_stream(Store(spark, tmp_path), STATEMENT_WORDS, 10)
        )
        query = (
            block_counts_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .foreachBatch(
                lambda batch_df, _: updates.extend(collect_sorted_rows(batch_df))
            )
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert [
            operator.operatorName for operator in query.lastProgress.stateOperators
        ] == ["stateStoreSave"]
        return [(*row[:-1], len(row[-1])) for row in updates]

    first_words = make_word_rows(1, [" ".join("w" * 70)], [], ["x"])
    second_words = make_word_rows(2, ["a b"])
    assert ingest_and_collect_updates(
        first_words[:64], first_words[60:66] + second_words
    ) == [(1, 0, 66, 1, 1, 2), (2, 0, 2, 1, 1, 1)]
    assert ingest_and_collect_updates(first_words[5:65], second_words[:1]) == []
    assert ingest_and_collect_updates(first_words[50:] + second_words) == [
        (1, 0, 71, 2, 3, 3)
    ]
