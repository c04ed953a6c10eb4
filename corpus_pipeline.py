"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve their
input columns, whatever their names, and empty input produces empty output. Each stage handles edge
cases the same way as the operator it calls.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.llm import mixing, packing, quality, repeats, simhash
from ardoise.llm.jobs import read_table
from ardoise.session import build_session
from ardoise.sources.scratch import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, even if that row is duplicated."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of more than 50 words or at least 400 bytes.

    All occurrences are removed, so no tie-breaking is needed and duplicate rows end up with empty
    text. No rows are dropped, null texts are unchanged, and ``n_chars`` is recomputed.
    """
    return repeats.remove_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the large ones to their target weights.

    Null is treated as its own source, and scheduling ties are broken by source name. Every row
    counts as one document, including duplicates and rows with null, empty or very long text.
    """
    return mixing.mix_sources(docs, mixing.build_flattened_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its token ids.

    Null or empty text encodes to just the EOS token, very long text is split into full-length
    sequences, and duplicate rows are packed separately. Among pieces of equal length, the one from
    the later document is placed first.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    A stage's intermediate files are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
