"""Mix data sources to target weights using Sainte-Lague apportionment.

The word budget is divided into fixed-size blocks. Blocks are allocated to sources by highest quotient,
and then to each source's shards in the same way, so every shard gets an integer quota and can be
processed independently. Each shard cycles through its documents in a seeded order until its quota is
filled. As a result, no document repeats before all the others have been used once, and at most one
document per shard is truncated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.frames import WORD_PATTERN, count_parts, unique_column_name
from roadledger.operators.joins import join_null_safe
from roadledger.sources.workspace import materialize

_SOURCES_SCHEMA = pa.schema(
    {"source": pa.string(), "party": pa.int64(), "shards": pa.int64()}
)
_TARGETS_SCHEMA = pa.schema(
    {
        "party": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quota": pa.int64(),
    }
)
_SHARDS_PER_TASK = 4096
# Use smaller shards until a source has enough to parallelize, but keep a minimum size: each may truncate a document.
_LEAST_SHARDS, _SMALLEST_SHARD = 1024, 100
_RESULT_COLUMNS = ("size", "source_size", "target", "taken")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    weights = [Fraction(weight) for weight in weights]
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            total * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def apportion_sainte_lague(
    weights: Sequence[Fraction | int], n_units: int
) -> list[int]:
    """Allocate each unit to the highest quotient, weight / (2 * units allocated + 1). Ties go to the lower index."""
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    # Allocate the guaranteed units in bulk by rounding the proportional shares of a slightly smaller total.
    bulk_units = max(n_units - len(weights), 0)
    allocated = [
        int(Fraction(weight) * bulk_units / total_weight + Fraction(1, 2))
        for weight in weights
    ]
    heap = sorted(
        (-Fraction(weight) / (2 * allocated[index] + 1), index)
        for index, weight in enumerate(weights)
    )
    for _ in range(n_units - sum(allocated)):
        index = heap[0][1]
        allocated[index] += 1
        heapq.heapreplace(
            heap, (-Fraction(weights[index]) / (2 * allocated[index] + 1), index)
        )
    return allocated


def allocate_word_blocks(
    weights: Sequence[Fraction | int],
    limits: Sequence[int],
    n_words: int,
    block_words: int,
) -> list[int]:
    """Allocate `n_words` in whole blocks with `apportion_sainte_lague`, within `limits` that sum to at least `n_words`.

    Words over a limit, and any remainder smaller than a block, go to the entries furthest below their proportional share.
    """
    block_counts = apportion_sainte_lague(weights, n_words // block_words)
    quotas = [
        min(n_blocks * block_words, limit)
        for n_blocks, limit in zip(block_counts, limits)
    ]
    total_weight = sum(weights)
    while remaining := n_words - sum(quotas):
        for index in sorted(
            range(len(weights)),
            key=lambda i: quotas[i] * total_weight - weights[i] * n_words,
        ):
            extra = (
                min(remaining, block_words, limits[index] - quotas[index])
                if weights[index]
                else 0
            )
            quotas[index], remaining = quotas[index] + extra, remaining - extra
    return quotas


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 16,
    documents_per_shard: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Add each row's word count (`size`), its source's `source_size` and `target`, and its sampled word count (`taken`).

    `budget` times the total word count is allocated across sources by weight, with each source and document
    capped at `max_epochs` times its size. `weights` is either a mapping from source to weight (default 0)
    or a list cycled over the sources in code point order, nulls last. Each source's sampled word count is
    within about one block of its target. The result depends on the seed but not on input order or
    partitioning, and the documents sampled for a given source quota do not depend on other sources.

    All input rows and columns are preserved, except that existing output columns are overwritten. A null text
    has zero words, long texts are counted in full, and null is treated as its own source. Duplicate rows
    count separately; they tie in the seeded order, so either may be truncated. Empty input returns an
    empty result. Only one row per source, as in `weights`, is collected to the driver.
    """
    spark = documents.sparkSession
    documents = documents.drop(*_RESULT_COLUMNS)
    row_struct = F.struct(
        *(documents[f"`{name}`"] for name in documents.columns)
    ).alias(unique_column_name(documents, "row"))
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    seeded_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    df = documents.select(
        row_struct, F.col("source").cast("string"), word_count, seeded_hash
    ).toDF("row", "source", "size", "draw")

    doc_counts = dict(df.groupBy("source").count().collect())
    source_names = sorted(doc_counts, key=lambda source: (source is None, source or ""))
    shard_counts = [
        max(
            count_parts(doc_counts[source], documents_per_shard),
            min(doc_counts[source] // _SMALLEST_SHARD, _LEAST_SHARDS),
        )
        for source in source_names
    ]
    sources = spark.createDataFrame(
        pa.table(
            [source_names, range(len(source_names)), shard_counts],
            schema=_SOURCES_SCHEMA,
        )
    )
    df = join_null_safe(df, sources, ["source"], "inner").withColumn(
        "shard", F.pmod("draw", "shards")
    )

    shard_sizes = materialize(
        df.groupBy("party", "shard").agg(F.sum("size").alias("shard_size"))
    )
    source_sizes = [
        size
        for _, size in sorted(
            shard_sizes.groupBy("party").agg(F.sum("shard_size")).collect()
        )
    ]
    targets = compute_capped_targets(
        source_sizes,
        _resolve_weights(source_names, weights),
        Fraction(budget) * sum(source_sizes),
        max_epochs,
    )
    source_quotas = allocate_word_blocks(
        targets,
        [max_epochs * size for size in source_sizes],
        round(sum(targets)),
        block_words,
    )
    plan = spark.createDataFrame(
        pa.table(
            [
                range(len(source_names)),
                source_sizes,
                [*map(float, targets)],
                source_quotas,
            ],
            schema=_TARGETS_SCHEMA,
        )
    )
    shard_quotas = _allocate_shard_quotas(
        shard_sizes,
        plan.select("party", "quota"),
        max(shard_counts, default=1),
        block_words,
        max_epochs,
    )
    shard_quotas = materialize(shard_quotas)

    shard_window = Window.partitionBy("party", "shard").orderBy("draw")
    word_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    df = df.withColumn("before", word_offset).join(
        shard_quotas.join(plan.drop("quota"), "party"), ["party", "shard"]
    )

    quota = F.col("quota")
    epoch_words = F.greatest("shard_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(quota % epoch_words - F.col("before"), F.lit(0)), "size"
    )
    sampled_words = (
        F.call_function("div", quota, epoch_words) * F.col("size") + partial_epoch_words
    )
    return df.select(
        "row.*", "size", "source_size", "target", sampled_words.alias("taken")
    )


def _resolve_weights(
    sources: list[str | None], weights: Mapping | Sequence
) -> list[float]:
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0) for source in sources]
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    return [weights[i % len(weights)] for i in range(len(sources))]


def _allocate_shard_quotas(
    shard_sizes: DataFrame,
    source_quotas: DataFrame,
    max_shards: int,
    block_words: int,
    max_epochs: int,
) -> DataFrame:
    """Split the word `quota` of each source (`party`) across its shards, in blocks, in proportion to `shard_size`.

    Blocks are allocated recursively over a tree of shard groups, so no task handles all shards of a large source.
    """
    if max_shards == 1:
        return shard_sizes.join(source_quotas, "party")

    def split_group_quota(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        sizes = group["shard_size"].to_pylist()
        quotas = allocate_word_blocks(
            sizes,
            [max_epochs * size for size in sizes],
            group["quota"][0].as_py(),
            block_words,
        )
        return group.select(["party", "shard", "shard_size"]).append_column(
            "quota", pa.array(quotas, pa.int64())
        )

    grouped = shard_sizes.withColumn(
        "group", F.call_function("div", F.col("shard"), F.lit(_SHARDS_PER_TASK))
    )
    group_sizes = grouped.groupBy("party", F.col("group").alias("shard")).agg(
        F.sum("shard_size").alias("shard_size")
    )
    group_quotas = _allocate_shard_quotas(
        group_sizes,
        source_quotas,
        count_parts(max_shards, _SHARDS_PER_TASK),
        block_words,
        max_epochs,
    )
    joined = grouped.join(
        group_quotas.select("party", F.col("shard").alias("group"), "quota"),
        ["party", "group"],
    )
    schema = "party long, shard long, shard_size long, quota long"
    return joined.groupBy("party", "group").applyInArrow(split_group_quota, schema)


def expand_mix(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per sampled copy of a document, truncating the last copy to the remaining words."""
    copy_col = unique_column_name(mix, "copy")
    copy_indices = F.sequence(
        F.lit(0), F.call_function("div", F.col("taken") - 1, F.col("size"))
    )
    exploded = mix.filter(F.col("taken") > 0).withColumn(
        copy_col, F.explode(copy_indices)
    )
    remaining_words = F.col("taken") - F.col(copy_col) * F.col("size")
    text = F.when(remaining_words >= F.col("size"), F.col("text")).otherwise(
        _truncate_words(F.col("text"), remaining_words)
    )
    return exploded.withColumn("text", text).drop(copy_col, *_RESULT_COLUMNS)


def _truncate_words(text: Column, max_words: Column) -> Column:
    spaced_words = F.regexp_extract_all(
        text, F.lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")
