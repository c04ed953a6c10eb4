"""Mine hard negatives for contrastive training: similar to an anchor, but less so than its positives.

Each positive defines a score *window* for its anchor. Candidates below the window are too easy to
be useful, and those above it are likely to be mislabeled positives. Both the positive and negative
searches run over Hilbert-ordered Parquet blocks, pruned per anchor by zone maps (``zone_maps``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.llm.vectors import SCALE, TILE_BYTES, tile_side, select_valid_vectors
from ardoise.llm.zone_maps import BlockLayout, VectorBlocks, add_hilbert_key
from ardoise.sources.scratch import materialize


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = SCALE,
    block_size: int = 128,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return triplets (``anchor_id``, ``positive_id``, ``negative_id``) with ``rank`` and scores.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``, and ``anchors`` lists a
    subset of its ``vec_id`` values. A score is the inner product with the anchor, with each
    component x quantized to ``floor(scale * x)``. Each anchor is paired with the top ``positives``
    other vectors with the same label. Each pair gets the top ``negatives`` vectors with a different
    label whose ``negative_score``, as a percentage of ``positive_score``, is in the inclusive range
    ``percent``. Ties always go to the smaller id.

    A positive with a score below zero gets no negatives. Rows with a null id, label or vector, or a
    null or non-finite component, are excluded. Duplicate ids are resolved by keeping the greatest
    row. Shorter vectors are zero-padded, and scores are clamped to the range of a long. Extra
    columns are ignored, and the result is empty if either input is empty.
    """
    if min(positives, negatives, block_size, tile_bytes) < 1 or not scale > 0:
        raise ValueError("the counts, the sizes and the scale must be positive")
    if not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(f"percent must be a range within 0 to 100, not {percent}")
    vectors = materialize(
        select_valid_vectors(vectors, scale, "label").withColumn(
            "label", F.col("label").cast("long")
        )
    )
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    layout = BlockLayout(dim, scale, block_size, tile_side(dim, tile_bytes))
    keyed_vectors = materialize(add_hilbert_key(vectors, dim))
    queries = materialize(
        keyed_vectors.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    )

    with_positives = materialize(
        queries.join(
            _find_positives(keyed_vectors, queries, positives, layout), "vec_id"
        )
    )
    score_windows = with_positives.withColumns(
        {
            "lows": _score_thresholds(percent[0], F.ceil),
            "highs": _score_thresholds(percent[1], F.floor),
        }
    )
    negatives_df = VectorBlocks(keyed_vectors, ["curve"], layout).search(
        score_windows, negatives, same_label=False
    )
    positive_pairs = with_positives.select(
        F.col("vec_id").alias("anchor_id"),
        F.posexplode("positives").alias("window", "positive"),
    )
    return negatives_df.join(positive_pairs, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive.vec_id AS positive_id",
        "rank_no AS rank",
        "vec_id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )


def _find_positives(
    keyed_vectors: DataFrame, anchors: DataFrame, top_k: int, layout: BlockLayout
) -> DataFrame:
    """Find each anchor's ``positives``. Sorting by label first gives most blocks a single label."""
    unbounded_queries = anchors.selectExpr(
        "*", f"array({-(2**63)}L) AS lows", f"array({2**63 - 1}L) AS highs"
    )
    blocks = VectorBlocks(keyed_vectors, ["label", "curve"], layout)
    return (
        blocks.search(unbounded_queries, top_k, same_label=True)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
        .withColumnRenamed("anchor_id", "vec_id")
    )


def _score_thresholds(percent: int, round_fn: Callable[[Column], Column]) -> Column:
    """Compute a percentage of each positive's score using exact decimal arithmetic."""
    return F.transform(
        "positives.score",
        lambda score: round_fn(score.cast("decimal(19)") * percent / 100).cast("long"),
    )
