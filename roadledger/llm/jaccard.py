"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles and multiple prefix filters.

Two sufficiently similar sets share a prefix token under any global token ordering (Chaudhuri, Ganti
and Kaushik, 2006). Candidate pairs are generated from prefixes in ascending frequency order, and must
also share a prefix token under additional independent orderings before their sets are compared
(Rong et al., 2013). None of the filters produces false negatives.

Groups of duplicates never require an all-pairs comparison. Identical texts collapse into one node. Each
node is first compared with the hub of each of its prefix tokens, which connects a group of near-duplicates
in linear time. Only cross-component pairs remain after that, and a large component's core prunes most of
them before they are generated (`group_pairs`). Skewed text, token, hub and cluster keys are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm import arrays
from roadledger.llm.frames import (
    WORD_PATTERN,
    byte_count,
    content_key,
    count_parts,
    unique_column_name,
)
from roadledger.llm.group_pairs import pairs_across_groups
from roadledger.operators.components import connected_components
from roadledger.operators.joins import (
    HotKeys,
    find_hot_keys,
    join_on_key,
    materialize_totals,
    with_group_totals,
)
from roadledger.sources.workspace import freeing_shuffles, materialize, staged

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_BYTES_PER_ROW = 64
_SETS_SCHEMA = "content binary, node long, size long, lone long, tokens array<bigint>, prefixes array<array<bigint>>"


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    orders: int = 3,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `is_first` columns.

    A-Z are lowercased and words are split on ASCII whitespace. A document's set contains its distinct
    shingles of `shingle_words` words; a shorter document is a single shingle. Two documents match when
    the Jaccard similarity of their sets of 64-bit shingle hashes is at least `threshold`. `component_id`
    is the minimum `doc_id` in the connected component, and `is_first` flags the row with that id. If ids
    are duplicated or null, it flags one such row and all rows with the same id and text.

    All input rows and columns are preserved, except that existing output columns are overwritten. A text
    that is null or has no words has an empty set and matches nothing. A row with a null `doc_id` matches
    normally, but `component_id` is null only if every id in the cluster is null. Long texts are not
    truncated, and empty input returns an empty result.
    """
    content_col = unique_column_name(documents, "content")
    keyed = documents.drop("n_shingles", "component_id", "is_first").withColumn(
        content_col, content_key("text")
    )
    clusters, hot_content_keys = _cluster_texts(
        documents, threshold, shingle_words, orders, block_bytes
    )
    clusters = clusters.withColumnRenamed("content", content_col)
    has_no_shingles = F.col("n_shingles") == 0
    clustered = join_on_key(
        keyed, clusters, [content_col], left_hot=hot_content_keys, salt_by=["doc_id"]
    )
    return clustered.drop(content_col).withColumns(
        {
            "component_id": F.when(has_no_shingles, F.col("doc_id")).otherwise(
                F.col("component_id")
            ),
            "is_first": has_no_shingles
            | (F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("component_id"))),
        }
    )


def keep_first_per_cluster(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    orders: int = 3,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` flags as `is_first`, with only the input columns.

    Rows are deduplicated on `doc_id` and `text`. Texts that are null or have no words belong to no cluster
    and are also kept. Rows are selected by a composite key of id and text, which differs across copies of
    a text, so the lookup and deduplication share a single shuffle that needs no salting.
    """
    clusters, _ = _cluster_texts(
        documents, threshold, shingle_words, orders, block_bytes
    )
    key_col, keep_col = (
        unique_column_name(documents, name) for name in ("row", "chosen")
    )
    first_keys = (
        clusters.filter("is_first")
        .select(_row_key("component_id", F.col("content")), "is_first")
        .toDF(key_col, keep_col)
    )
    deduplicated = documents.withColumn(
        key_col, _row_key("doc_id", content_key("text"))
    ).dropDuplicates([key_col])
    is_blank = F.isnull("text") | ~F.col("text").rlike(WORD_PATTERN)
    return (
        deduplicated.join(first_keys.hint("merge"), key_col, "left")
        .filter(F.col(keep_col) | is_blank)
        .drop(key_col, keep_col)
    )


def _row_key(doc_id: str, content: Column) -> Column:
    return content_key(doc_id, F.hex(content))


def _cluster_texts(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    orders: int,
    block_bytes: int,
) -> tuple[DataFrame, HotKeys]:
    """Return `content`, `n_shingles`, `component_id` and `is_first` per distinct text, and the hot content keys."""
    if not 0 < threshold <= 1 or orders < 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and orders and shingle_words must be positive"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    keyed = documents.select(content_key("text").alias("content"), "text", "doc_id")
    texts = _assign_blocks(
        keyed.drop("doc_id").dropDuplicates(["content"]), block_bytes
    )
    with freeing_shuffles(documents.sparkSession):
        with staged(documents.sparkSession, texts) as distinct_texts:
            sets = _build_ordered_sets(
                distinct_texts, least, shingle_words, orders, block_bytes
            )
        components = _find_components(sets.filter(F.size("tokens") > 0), least)

    nodes = sets.select("content", "size", "node").join(components, "node", "left")
    content_stats = keyed.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), _row_count()
    )
    members = nodes.join(content_stats, "content").withColumn(
        "component", F.coalesce("component", "node")
    )
    members, hot_content_keys = materialize_totals(members, ["content"])
    first_member = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content")).alias(
        "first"
    )
    clusters = with_group_totals(members, "component", first_member).select(
        "content",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.content") == F.col("content")).alias("is_first"),
    )
    return materialize(clusters), hot_content_keys


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the per-text offsets into it."""
    data, offsets = arrays.flatten_bytes(texts)
    word_hashes, word_offsets = _hash_words(_LOWERCASE_TABLE[data], offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )

    # Zero-pad each text so that one shorter than `shingle_words` still produces a single shingle.
    padded = np.zeros(
        len(word_hashes) + len(word_counts) * shingle_words + shingle_words, np.uint64
    )
    text_starts = word_offsets[:-1] + np.arange(len(word_counts)) * shingle_words
    padded[arrays.ranges(text_starts, word_counts)] = word_hashes
    hashes = padded[: len(padded) - shingle_words]
    for shift in range(1, shingle_words):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * arrays.GOLDEN_GAMMA + padded[
            shift : shift + len(hashes)
        ]
    hashes = arrays.mix64(hashes[arrays.ranges(text_starts, shingle_counts)])

    set_offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in zip(set_offsets[:-1].tolist(), set_offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(
        hashes, arrays.offsets_to_segment_ids(set_offsets)
    )
    return hashes[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[set_offsets]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (the sum of its 8-byte chunk hashes) and the per-text word offsets."""
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    unused_bits = np.uint64(64) - np.uint64(8) * np.minimum(
        remaining_bytes, np.uint64(8)
    )
    chunks = (
        arrays.sliding_8byte_view(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
        << unused_bits
    )
    chunk_hashes = arrays.mix64(
        arrays.mix64(chunks) + remaining_bytes * arrays.GOLDEN_GAMMA
    )
    return np.add.reduceat(
        chunk_hashes, arrays.lengths_to_offsets(chunk_counts)[:-1]
    ), np.searchsorted(starts, offsets)


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add a unique `node` id, and a `block` id that groups adjacent texts into blocks of about `block_bytes`.

    If rows are written in this order, the blocks can be read sequentially without a shuffle.
    """

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0
        for batch in arrays.split_batches(batches, "text"):
            sizes = (
                pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
                + _BYTES_PER_ROW
            )
            offsets = bytes_seen + arrays.lengths_to_offsets(sizes)
            block_ids = batch["task"].to_numpy() << 32 | offsets[:-1] // block_bytes
            bytes_seen = offsets[-1]
            yield batch.drop_columns("task").append_column("block", pa.array(block_ids))

    id_columns = {
        "node": F.monotonically_increasing_id(),
        "task": F.spark_partition_id().cast("long"),
    }
    return texts.withColumns(id_columns).mapInArrow(
        add_block_ids, "content binary, text string, node long, block long"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Group consecutive rows by `block`. A block that spans two input splits is yielded once per split."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(batch["block"].to_numpy())),
                len(batch),
            ]
        )
    )
    for block_id, block_slices in groupby(
        slices, lambda batch_slice: batch_slice["block"][0].as_py()
    ):
        yield block_id, pa.Table.from_batches(block_slices)


def _build_block_sets(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    batch_sets = [
        build_shingle_sets(batch["text"], shingle_words)
        for batch in arrays.split_batches(block.to_batches(), "text")
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in batch_sets])
    return np.concatenate(
        [tokens for tokens, _ in batch_sets]
    ), arrays.lengths_to_offsets(sizes)


def _build_ordered_sets(
    distinct_texts: DataFrame,
    least: Fraction,
    shingle_words: int,
    orders: int,
    block_bytes: int,
) -> DataFrame:
    """Return one `node` per distinct text with its set `size` and, if it can reach similarity `least`, its sorted tokens.

    `lone` counts the tokens unique to the text. They sort first in every ordering and cannot match, so
    they are omitted from `tokens` (ascending frequency) and `prefixes` (one per additional ordering).
    """
    n_buckets = count_parts(
        distinct_texts.agg(F.sum(byte_count("text") + _BYTES_PER_ROW)).first()[0],
        block_bytes,
    )

    def sort_block_tokens(block: pa.Table, block_counters: pa.Table) -> pa.Table:
        tokens, offsets = _build_block_sets(block, shingle_words)
        frequency = _lookup_counts(_counter_indices(tokens, n_buckets), block_counters)
        sizes, text_ids = np.diff(offsets), arrays.offsets_to_segment_ids(offsets)
        singleton_counts = np.bincount(text_ids[frequency == 1], minlength=len(block))
        prefix_lengths = np.maximum(_prefix_length(sizes, least) - singleton_counts, 0)

        can_match = (frequency > 1) & (prefix_lengths > 0)[text_ids]
        tokens, frequency, text_ids = (
            tokens[can_match],
            frequency[can_match],
            text_ids[can_match],
        )
        offsets = np.searchsorted(text_ids, np.arange(len(block) + 1))
        extra_orderings = [
            tokens[np.lexsort((arrays.mix64(tokens + np.uint64(order)), text_ids))]
            for order in range(1, orders)
        ]
        list_lengths = np.repeat(prefix_lengths, orders - 1)
        starts = (offsets[:-1, None] + np.arange(orders - 1) * len(tokens)).ravel()
        prefixes = np.concatenate([tokens[:0], *extra_orderings])[
            arrays.ranges(starts, list_lengths)
        ].view(np.int64)
        return pa.table(
            {
                "content": block["content"],
                "node": block["node"],
                "size": sizes,
                "lone": singleton_counts,
                "tokens": arrays.to_list_array(
                    tokens[np.lexsort((tokens, frequency, text_ids))].view(np.int64),
                    offsets,
                ),
                "prefixes": arrays.to_list_array(
                    arrays.to_list_array(
                        prefixes, arrays.lengths_to_offsets(list_lengths)
                    ),
                    np.arange(len(block) + 1) * (orders - 1),
                ),
            }
        )

    shared_counters = _find_shared_counters(distinct_texts, n_buckets, shingle_words)
    cogrouped = distinct_texts.groupBy("block").cogroup(
        shared_counters.groupBy("block")
    )
    return materialize(
        cogrouped.applyInArrow(
            lambda block, counters: arrays.release_memory_and_return(
                sort_block_tokens(block, counters)
            ),
            _SETS_SCHEMA,
        )
    )


def _prefix_length(size: np.ndarray, least: Fraction) -> np.ndarray:
    """Return the length of the prefix that another set must overlap to reach Jaccard similarity `least`."""
    return np.minimum(
        size, size * (least.denominator - least.numerator) // least.denominator + 1
    )


def _counter_indices(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """Map each token to a counter index: the bucket in the high 32 bits, and the counter within it in the low 32.

    Rare collisions overestimate a token's frequency, which only affects the token ordering.
    """
    high = tokens >> np.uint64(32)
    low = tokens & np.uint64(0xFFFFFFFF)
    return ((high * np.uint64(buckets)) >> np.uint64(32) << np.uint64(32) | low).view(
        np.int64
    )


def _find_shared_counters(
    distinct_texts: DataFrame, buckets: int, shingle_words: int
) -> DataFrame:
    """Return each block's counters that are shared by multiple texts, with their global counts.

    Counts are pre-aggregated per block, so even a token present in every text adds little skew to its bucket.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, texts in _iter_blocks(batches):
            counters, counts = np.unique(
                _counter_indices(_build_block_sets(texts, shingle_words)[0], buckets),
                return_counts=True,
            )
            yield from _pack_counters(
                np.full(len(counters), block_id), counters, counts
            ).to_batches()

    def merge_counts(bucket: pa.Table) -> pa.Table:
        block_ids, counters, counts = _unpack_counters(bucket)
        _, inverse = np.unique(counters, return_inverse=True)
        counts = np.bincount(inverse, counts)[inverse]
        return _pack_counters(
            block_ids[counts > 1],
            counters[counts > 1],
            np.minimum(counts[counts > 1], 0xFFFFFFFF),
        )

    schema = "block long, bucket long, counters binary, hits binary"
    partial_counts = distinct_texts.select("block", "text").mapInArrow(
        count_per_block, schema
    )
    return materialize(
        partial_counts.groupBy("bucket").applyInArrow(merge_counts, schema)
    )


def _pack_counters(
    block_ids: np.ndarray, counters: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack counters into one row per block and bucket; a row per token would cost more to shuffle than the text."""
    starts = np.flatnonzero(arrays.run_start_mask(block_ids, counters >> 32))
    packed = (
        arrays.to_binary_array(values.astype(np.uint32), [*starts, len(block_ids)])
        for values in (counters, counts)
    )
    return pa.table(
        [block_ids[starts], counters[starts] >> 32, *packed],
        ["block", "bucket", "counters", "hits"],
    )


def _unpack_counters(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (counters, offsets), (counts, _) = (
        arrays.from_binary_array(rows[column], np.uint32)
        for column in ("counters", "hits")
    )
    block_ids, bucket_ids = (
        np.repeat(rows[column].to_numpy(), np.diff(offsets))
        for column in ("block", "bucket")
    )
    return block_ids, bucket_ids << 32 | counters, counts


def _lookup_counts(counters: np.ndarray, shared_counters: pa.Table) -> np.ndarray:
    """Look up each counter's global count, defaulting to 1 for counters that are not shared."""
    frequency = np.ones(len(counters), np.int64)
    if len(shared_counters):
        _, shared_ids, counts = _unpack_counters(shared_counters.sort_by("bucket"))
        unique_ids, first_indices = np.unique(shared_ids, return_index=True)
        order = np.argsort(counters)
        positions = np.minimum(
            np.searchsorted(unique_ids, counters[order]), len(unique_ids) - 1
        )
        frequency[order] = np.where(
            unique_ids[positions] == counters[order],
            counts[first_indices[positions]],
            1,
        )
    return frequency


def _find_components(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the connected `component` of every `node` with at least one match."""
    size = F.col("size")
    prefix_length = (
        F.floor(size * (least.denominator - least.numerator) / least.denominator)
        + 1
        - F.col("lone")
    )
    prefix_tokens = sets.select(
        "node",
        "size",
        "lone",
        F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))),
    )
    position = F.col("lone") + F.col("pos")
    postings = prefix_tokens.select(
        F.col("col").alias("token"),
        F.struct(position.alias("place"), "size", "node").alias("b"),
    )

    hubs = postings.groupBy("token").agg(
        F.min("b").alias("a"), F.min("b.size").alias("smallest"), _row_count()
    )
    hubs, hot_tokens = materialize_totals(hubs, ["token"])
    can_match = _passes_positional_filter(
        F.col("b"), F.col("b.size") + F.col("smallest"), least
    )
    with_hubs = join_on_key(postings, hubs, ["token"], left_hot=hot_tokens)
    postings = materialize(with_hubs.filter(can_match).select("token", "a", "b"))
    hub_components = connected_components(_links(postings, sets, least))

    with_groups = postings.select("token", "b", F.col("b.node").alias("node")).join(
        hub_components, "node", "left"
    )
    with_groups = materialize(
        with_groups.select("token", "b", F.coalesce("component", "node").alias("group"))
    )
    cross_group_edges = _links(
        pairs_across_groups(with_groups, sets, hot_tokens, least), sets, least
    )
    return connected_components(
        hub_components.toDF("a", "b").unionByName(cross_group_edges)
    )


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _passes_positional_filter(
    posting: Column, combined_size: Column, least: Fraction
) -> Column:
    """Check whether enough tokens remain from this position for two sets of `combined_size` total tokens to match."""
    return _meets_threshold(posting["size"] - posting["place"], combined_size, least)


def _meets_threshold(overlap: Column, combined_size: Column, least: Fraction) -> Column:
    return (
        overlap.cast("long") * (least.numerator + least.denominator)
        >= combined_size * least.numerator
    )


def _links(candidates: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return edges `a`, `b` for candidates that pass the positional filter, extra prefix filters and exact Jaccard check."""
    a, b = F.col("a"), F.col("b")
    combined_size = a["size"] + b["size"]
    pairs = candidates.filter(
        (a["node"] != b["node"])
        & _passes_positional_filter(a, combined_size, least)
        & _passes_positional_filter(b, combined_size, least)
    )
    endpoints = F.least(a["node"], b["node"]).alias("a"), F.greatest(
        a["node"], b["node"]
    ).alias("b")
    pairs = materialize(
        pairs.select(*endpoints, combined_size.alias("sizes")).distinct()
    )
    hot_nodes = find_hot_keys(
        pairs.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
    )

    def join_both_endpoints(rows: DataFrame, column: str) -> DataFrame:
        values = sets.select("node", column)
        rows = join_on_key(
            rows, values.toDF("a", "of_a"), ["a"], left_hot=hot_nodes, salt_by=["b"]
        )
        return join_on_key(
            rows, values.toDF("b", "of_b"), ["b"], left_hot=hot_nodes, salt_by=["a"]
        )

    all_prefixes_overlap = F.forall(
        F.zip_with("of_a", "of_b", F.arrays_overlap), lambda overlaps: overlaps
    )
    pairs = (
        join_both_endpoints(pairs, "prefixes")
        .filter(all_prefixes_overlap)
        .select("a", "b", "sizes")
    )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return (
        join_both_endpoints(pairs, "tokens")
        .filter(_meets_threshold(overlap, F.col("sizes"), least))
        .select("a", "b")
    )
