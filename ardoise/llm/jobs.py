"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Each job returns a compact report that can be stored and compared across runs. Texts and token ids
are represented by checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.llm import (
    chats,
    lexical,
    lines,
    mixing,
    negatives,
    packing,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from ardoise.llm.columns import text_bytes
from ardoise.llm.terms import TERM_PATTERN

CONTEXT_TOKENS = 1024
SHARDS = 16
# Vectors whose id is a multiple of this stride are used as queries.
QUERY_STRIDE = 50
# Label noise for negative mining: vectors whose id is a multiple of the stride get the next class.
NOISE_STRIDE, CLASSES = 7, 10
# Number of label folds, one of which is held out.
FOLDS = 5

# DuckDB reference query for ``nearest_vectors``: compares every query with every vector.
NEAREST_VECTORS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# DuckDB reference query for the leading columns of ``repeated_lines``: compares full lines.
REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT doc_id, line_no, line,
           translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

# DuckDB reference query for ``hard_negatives``: compares every anchor with every vector.
HARD_NEGATIVES_SQL = f"""
WITH usable AS (
    SELECT vec_id, if(vec_id % {NOISE_STRIDE} = 0, (label + 1) % {CLASSES}, label) AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
           list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % {QUERY_STRIDE} = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (
           PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id
       ))::INTEGER AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""

# DuckDB reference query for ``benchmark_matches``: scores every document for every item.
BENCHMARK_MATCHES_SQL = f"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM_PATTERN}'
    )) AS term
    FROM texts
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS total, sum(tf) AS length FROM counts
), postings AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * total + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               AS w,
           50 + (50 * sum(tf) OVER (PARTITION BY doc_id) * total) // length AS m
    FROM counts, corpus
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL)
    JOIN postings USING (term)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored
QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal logged conversations as training transcripts."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = tokens.count_tokens(_read_texts(spark, data_dir))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails a base rule and whether it is kept."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *quality.BASE_MEASURES,
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        *(name for name in quality.MEASURES if name not in quality.BASE_MEASURES),
        "failed_rules",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated spans, their total size and a checksum of the remaining text.

    The trailing columns describe passages of over 50 words shared with other documents, including
    their repeat groups. Most of these passages are too short to be removed.
    """

    def sum_span_lengths(column: str) -> Column:
        return F.expr(
            f"aggregate({column}, 0L, (total, span) -> total + span.end - span.start)"
        )

    return repeats.mark_repeats_and_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
        "spans",
        (F.size("passages") > 0).alias("has_repeated_passage"),
        sum_span_lengths("passages").alias("n_passage_bytes"),
        "passages",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vectors by inner product for each query embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.top_k_inner_product(vectors_df, queries_df, k=5)


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a data mixture that downweights large sources."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(
        documents_df, mixing.build_flattened_mixture(documents_df)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence. One label fold is held out for testing."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    train_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    return toxicity.score_toxicity(_read_texts(spark, data_dir), train_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count. Adding a shard reshuffles them."""
    return sharding.shard_documents(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the training sequences and its token id checksum."""
    return packing.pack_documents(_read_texts(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's boilerplate lines, and checksum the remaining text."""
    return lines.mark_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size(lines.split_text_lines()).cast("long").alias("n_lines"),
        lines.count_dropped_lines().alias("n_dropped"),
        F.sha2(lines.remaining_text(), 256).alias("kept_sha256"),
        "flips",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine up to three hard negatives for each of every anchor's top five positives."""
    label = F.col("label").cast("long")
    noisy_label = F.when(
        F.col("vec_id") % NOISE_STRIDE == 0, (label + 1) % CLASSES
    ).otherwise(label)
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "label", noisy_label
    )
    anchors_df = vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return negatives.mine_hard_negatives(vectors_df, anchors_df)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return lexical.rank_documents(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
