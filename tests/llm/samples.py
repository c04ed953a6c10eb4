"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from ardoise.llm.encoder import DEFAULT_TOKENIZER

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Names that the operators use for their intermediate or output columns.
COLLIDING_COLUMNS = (
    "row key data spans found verdict kept n_words stream block slot shard partition rank number"
    " lot bucket count copy leader fingerprint others document terms toxic score n_bytes start a.b"
    " weight offset turn share ends quota epoch units row_no task runs shared passages"
    " flips line line_no high low curve segment column lows window length counts term"
).split()

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate text that passes the quality rules and shares no passage with other seeds."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))

    return " ".join(
        random_word() + rng.choice(["", "", "", "", ",", ".\n"])
        for _ in range(num_words)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a null id, and a duplicate row and id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "Two WORDS"),
        (None, make_prose(1)),
        (6, make_prose(2)),
        (6, make_prose(2)),
        (7, make_prose(3)),
        (7, make_prose(4)),
        (-8, "İß ſ 😀 naïve\x00 it's <|endoftext|> 漢字\x1c end "),
        (9, make_prose(5, 30_000)),
        (2**62, "x" * 5000),
    ]


def texts_with_shared_passages() -> list[tuple[int, str]]:
    """Return three texts for each shared passage of 50, 51 and 60 short words.

    ``doc_id // 10`` is the passage length in words.
    """
    texts = []
    for num_words in (50, 51, 60):
        rng = random.Random(num_words)
        passage = " ".join(
            "".join(rng.choices("abcdefghik", k=4)) for _ in range(num_words)
        )
        for doc_id in range(10 * num_words, 10 * num_words + 3):
            delimiter = doc_id % 10
            texts.append(
                (
                    doc_id,
                    f"{make_prose(doc_id)}{delimiter} {passage} {delimiter}{make_prose(-doc_id - 1000)}",
                )
            )
    return texts


def make_documents_df(spark, texts, source_fn=lambda doc_id: "web", partitions=3):
    """Build a documents DataFrame from (id, text) pairs."""
    rows = [
        dict(
            doc_id=doc_id, text=text, source=source_fn(doc_id), n_chars=len(text or "")
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_colliding_columns(df):
    """Add columns whose names collide with those the operators use."""
    missing_columns = (name for name in COLLIDING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in missing_columns))


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffles in the physical plan that carry ``column``, top-level or nested."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffle_count = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        shuffle_count += (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
    return shuffle_count


def uses_python_workers(df) -> bool:
    return any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_PATH)


def reference_token_ids(text: str | None) -> list[int]:
    """Return the expected token ids by encoding the whole text directly with the tokenizer."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
