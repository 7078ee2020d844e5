"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Scores are exact integer inner products, computed by the `residues` module. Anchor blocks are cogrouped with
candidate chunks in two passes: within each label to find the positives, which define the score windows, then across
labels to find each window's top rows. Each tile emits only its local top-k, so pairs are never shuffled for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm import residues, vectors
from roadledger.llm.frames import count_parts
from roadledger.operators.joins import join_on_key, materialize_totals
from roadledger.operators.ranking import top_n
from roadledger.sources.workspace import materialize, materialize_counted

_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    scale: float = 256,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    block_size: int = 1 << 14,
    chunk_size: int = 1 << 14,
) -> DataFrame:
    """Return the top `n_negatives` negatives in the score window for each of an anchor's top `n_positives` positives.

    Both inputs need `vec_id`, `embedding` and `label`; other columns are ignored. Each component x is quantized
    to floor(`scale` * x). Rows are ranked by descending score, then ascending `vec_id`. Positives are other
    rows with the anchor's label. Negatives have a different label and a score within `window`, an inclusive
    percentage range of the positive's score; a positive that scores below zero has no negatives.
    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Duplicate ids are
    resolved by keeping the minimum (vector, label). Vectors may have any dimension and magnitude, and shorter
    ones are zero-padded; an error is raised only if a positive's score overflows 64 bits. The result is
    empty if either input is empty. `block_size` and `chunk_size` only affect the execution plan.
    """
    if not 0 <= window[0] <= window[1] <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the window needs ascending percentages from 0 to 100, and both counts must be positive"
        )
    anchors = materialize(_prepare_labelled_vectors(anchors))
    candidates, n_candidates = materialize_counted(
        _prepare_labelled_vectors(candidates)
    )
    top_positives = _find_top_positives(
        anchors, candidates, scale, n_positives, block_size, chunk_size
    )
    top_positives = top_positives.groupBy("query_id").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")
    )
    anchors, n_anchors = materialize_counted(
        anchors.join(top_positives.withColumnRenamed("query_id", "vec_id"), "vec_id")
    )

    def select_negatives(block: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("vec_id")
        candidate_ids = chunk["vec_id"].to_numpy()
        unique_labels = pc.unique(block["label"])
        anchor_labels, candidate_labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (block, chunk)
        )
        anchor_rows = zip(
            block["vec_id"].to_pylist(), anchor_labels, block["positives"].to_pylist()
        )
        triplets = [np.zeros((5, 0), np.int64)]
        for (anchor_id, label, positives), scores in zip(
            anchor_rows, _iter_scores(block, chunk, scale)
        ):
            has_other_label = candidate_labels != label
            for positive_id, positive_score in (row.values() for row in positives):
                min_score = -(-window[0] * positive_score // 100)
                max_score = window[1] * positive_score // 100
                eligible_indices = np.flatnonzero(
                    has_other_label & (scores >= min_score) & (scores <= max_score)
                )
                top_indices = eligible_indices[
                    vectors.smallest_k_indices(-scores[eligible_indices], n_negatives)
                ]
                triplets.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_id,
                            positive_id,
                            candidate_ids[top_indices],
                            positive_score,
                            scores[top_indices],
                        )
                    )
                )
        return pa.table(
            list(np.hstack(triplets)),
            [column.split()[0] for column in _TRIPLETS_SCHEMA.split(",")],
        )

    n_blocks = count_parts(n_anchors, block_size)
    n_chunks = count_parts(n_candidates, chunk_size)
    triplets = _apply_to_tiles(
        anchors, candidates, [], n_blocks, n_chunks, select_negatives, _TRIPLETS_SCHEMA
    )
    ranked = top_n(
        triplets,
        [F.desc("negative_score"), "negative_id"],
        n_negatives,
        "rank",
        ["anchor_id", "positive_id"],
    )
    return ranked.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_labelled_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & vectors.is_finite("embedding")
    )
    min_record = F.min(F.struct(F.col("embedding").alias("vector"), "label")).alias(
        "least"
    )
    deduplicated = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_record
    )
    return deduplicated.select(
        "vec_id", "least.vector", F.col("least.label").cast("string").alias("label")
    )


def _find_top_positives(
    anchors: DataFrame,
    candidates: DataFrame,
    scale: float,
    k: int,
    block_size: int,
    chunk_size: int,
) -> DataFrame:
    """Return the top `k` positives for each anchor. The number of tiles per label scales with its row count."""
    tagged_labels = anchors.select("label", F.lit(1).alias("asks")).union(
        candidates.select("label", F.lit(0))
    )
    label_sizes = tagged_labels.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum("asks") / block_size).cast("int").alias("blocks"),
        F.ceil(F.sum(1 - F.col("asks")) / chunk_size).cast("int").alias("chunks"),
    )
    label_sizes, hot_labels = materialize_totals(
        label_sizes.filter("blocks > 0 AND chunks > 0"), ["label"]
    )
    anchors, candidates = (
        join_on_key(
            df,
            label_sizes.toDF(*label_sizes.columns),
            ["label"],
            left_hot=hot_labels,
            salt_by=["vec_id"],
        )
        for df in (anchors, candidates)
    )

    def select_positives(block: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("vec_id")
        anchor_ids = block["vec_id"].to_numpy()
        candidate_ids = chunk["vec_id"].to_numpy()
        top_ids = []
        top_scores = []
        for anchor, scores in zip(anchor_ids, _iter_scores(block, chunk, scale)):
            top_indices = vectors.smallest_k_indices(~scores, k + 1)
            top_indices = top_indices[candidate_ids[top_indices] != anchor][:k]
            if residues.INT64_INFO.max in scores[top_indices]:
                raise OverflowError(
                    f"a positive of the anchor {anchor} has a score that does not fit 64 bits"
                )
            top_ids.append(candidate_ids[top_indices])
            top_scores.append(scores[top_indices])
        return vectors.build_neighbour_table(anchor_ids, top_ids, top_scores, np.int64)

    schema = "query_id long, vec_id long, score long"
    local_top_k = _apply_to_tiles(
        anchors,
        candidates,
        ["label"],
        F.col("blocks"),
        F.col("chunks"),
        select_positives,
        schema,
    )
    return vectors.merge_top_k(local_top_k, F.desc("score"), k)


def _apply_to_tiles(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    n_blocks: int | Column,
    n_chunks: int | Column,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to every pair of anchor block and candidate chunk that match on `join_keys`."""
    tiled_anchors = anchors.withColumn(
        "block", vectors.hash_partition_id(n_blocks, 0)
    ).withColumn("chunk", vectors.explode_partition_ids(n_chunks))
    tiled_candidates = candidates.withColumn(
        "chunk", vectors.hash_partition_id(n_chunks, 0)
    ).withColumn("block", vectors.explode_partition_ids(n_blocks))
    tile_keys = [*join_keys, "block", "chunk"]
    return (
        tiled_anchors.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(tile_func, schema)
    )


def _iter_scores(
    block: pa.Table, chunk: pa.Table, scale: float
) -> Iterator[np.ndarray]:
    """Yield the exact scores of each anchor in `block` against all candidates in `chunk`."""
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (block, chunk)
    )
    anchor_matrix, candidate_matrix = (
        np.floor(scale * vectors.to_padded_matrix(table["vector"], dim))
        for table in (block, chunk)
    )
    return residues.iter_inner_products(anchor_matrix, candidate_matrix)
