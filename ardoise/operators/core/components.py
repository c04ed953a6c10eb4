"""Connected components by iterative graph contraction.

Edges are sorted to colocate neighbours, and each task contracts its edges in chunks of bounded
size. A node that occurs in several chunks links their roots, producing a smaller graph that is
processed recursively. Graphs made up of many small scopes, such as pharmacies, nearly converge in
the first pass; a long chain shrinks by a constant fraction of its nodes per pass.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.operators.core.joins import skew_join
from ardoise.settings import get_block_rows
from ardoise.sources.scratch import materialize

_BLOCKS_PER_CHUNK = 8

Batches = Iterator[pa.RecordBatch]


def connected_components(edges_df: DataFrame, scope_col: str) -> DataFrame:
    """Label every node of a graph with its connected component.

    ``edges_df`` has the string columns ``a`` and ``b`` and an integer column named by
    ``scope_col``; equal strings in different scopes are different nodes. The result has the scope
    column, ``node``, and ``component``, an arbitrary label that uniquely identifies the component.
    """
    scoped_df = edges_df.select(
        *(F.concat_ws(":", scope_col, endpoint).alias(endpoint) for endpoint in "ab")
    )
    node_parts = F.split("node", ":", 2)
    return _label_components(materialize(scoped_df), depth=0).select(
        node_parts[0].cast(edges_df.schema[scope_col].dataType).alias(scope_col),
        node_parts[1].alias("node"),
        "component",
    )


def _label_components(edges_df: DataFrame, depth: int) -> DataFrame:
    # Sort each edge by its lower endpoint hash, reseeded at each depth so that no choice of node IDs
    # keeps adjacent edges apart. Also sorting by endpoints lets a high-degree node span tasks.
    sort_key = F.least(*(F.xxhash64(F.lit(depth), endpoint) for endpoint in "ab"))
    chunk_size = _BLOCKS_PER_CHUNK * get_block_rows(edges_df.sparkSession)
    nodes_df = materialize(
        edges_df.orderBy(F.substring_index("a", ":", 1), sort_key, "a", "b")
        .mapInArrow(_make_chunk_contractor(chunk_size), "node string, root string")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )
    labels_df = nodes_df.selectExpr("node", "roots[0] AS component")
    root_edges_df = nodes_df.selectExpr(
        "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
    )
    if root_edges_df.isEmpty():
        return labels_df
    merged_df = materialize(
        _label_components(root_edges_df.distinct(), depth + 1).toDF(
            "component", "merged"
        )
    )
    return skew_join(labels_df, merged_df, ["component"], "left", by=["node"]).select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _make_chunk_contractor(chunk_size: int) -> Callable[[Batches], Batches]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        a, b = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": endpoints.dictionary, "root": endpoints.dictionary.take(root)}
        )

    def contract_chunks(batches: Batches) -> Batches:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            pending = pa.Table.from_batches([*buffered_batches, batch])
            while len(pending) >= chunk_size:
                yield find_roots(pending.slice(0, chunk_size))
                pending = pending.slice(chunk_size)
            buffered_batches = pending.to_batches() if len(pending) else []
        if buffered_batches:
            yield find_roots(pa.Table.from_batches(buffered_batches))

    return contract_chunks
