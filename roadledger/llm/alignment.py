"""Per-document and corpus-wide token alignment between two tokenizers, using external (spill-based) aggregation.

Tokenizers A and B encode the same bytes. Token boundaries shared by both split the tokens into
*groups*, and an A token and a B token with overlapping byte ranges form a *link*. An id pair's *count*
is its document frequency: the number of documents in which it is linked.

1. A single pass tokenizes and aligns the texts and spills (pair, document) records as runs; see `spills`.
2. Each partition's runs are tree-merged, about `fan_in` at a time, until one remains.
   Only distinct pairs are merged, so a pair that appears in every document does not cause skew.
3. Counts and maxima are propagated down the merge tree, each branch receiving only those of its own pairs.
4. Each run converts them into per-document contributions, which are summed per spill.

Each Spark group holds at most about `fan_in` runs or one spill, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from roadledger.llm import arrays, spills
from roadledger.llm.encoders import ByteLevelEncoder, Encoder, SentencePieceEncoder
from roadledger.llm.frames import count_parts
from roadledger.sources.workspace import freeing_shuffles, materialize, staged

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# Per-document overhead counted towards the spill threshold, so that empty documents also trigger a flush.
_RECORDS_PER_ROW = 32


@dataclass(frozen=True)
class Alignment:
    """Alignment result: `documents` has one row per input row; `pairs` has `a_id`, `b_id`, `count` and `is_best`."""

    documents: DataFrame
    pairs: DataFrame


class TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, per-text offsets into them, and each token's end byte offset."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


def align_tokenizers(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    spill_records: int = 1 << 21,
    radix_bits: int = 5,
    fan_in: int = 64,
) -> Alignment:
    """Tokenize each `text`, prefixed with a space, with two tokenizers and align the tokens.

    A path ending in `.json` is loaded as a byte-level `tokenizers` definition, any other as a
    SentencePiece model. Special token strings are treated as plain text. Each output row has `doc_id` and:

    - `n_a`, `n_b`, `n_groups` and `n_links`;
    - `n_best`: the number of links whose count is the maximum for their A id, including ties;
    - `count_sum`: the sum of the links' counts;
    - `groups`: the token ids, serialized as `a1,a2|b1;a3|b2,b3`. This is about four times the size of the
      text, so `transform_groups` can replace it with a digest or null before it is stored.

    A text that is null, empty or does not round-trip through both tokenizers has no tokens, giving zero
    counts and empty `groups`. Texts are never truncated. Every row counts as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns empty
    results. The last three parameters only affect the execution plan.
    """
    if (
        fan_in < 2
        or not 0 <= radix_bits <= 16
        or not 0 < spill_records <= spills.MAX_ROWS * _RECORDS_PER_ROW // 2
    ):
        raise ValueError(
            "a merge takes two runs or more, a radix 16 bits at most, and a spill 2^25 records at most"
        )
    spark = documents.sparkSession
    partitioner = spills.RadixPartitioner(radix_bits)
    spill_df = _build_spill_runs(
        documents,
        (_load_encoder(a_path), _load_encoder(b_path)),
        partitioner,
        spill_records,
    )
    observation = Observation()
    spill_df = spill_df.observe(
        observation, F.count_if(F.col("row") == 0).alias("spills")
    )

    with freeing_shuffles(spark), staged(
        spark, spill_df.withColumn("groups", transform_groups(F.col("groups")))
    ) as staged_df:
        runs = staged_df.where(F.isnotnull("partition")).select(
            "partition", "run", "pairs", "postings"
        )
        apply_to_branches, partition_totals = _merge_partition_runs(
            runs, observation.get.get("spills", 0), fan_in
        )
        contributions = materialize(
            apply_to_branches(_compute_run_contributions, "run long, sums binary")
        )
        doc_rows = materialize(
            staged_df.where(F.isnotnull("row")).select(
                "run", "row", "doc_id", *_SIZE_COLUMNS, "groups"
            )
        )

    sum_columns = [
        F.lit(0).cast("long").alias(name) for name in ("n_best", "count_sum")
    ]
    schema = doc_rows.select("doc_id", *_SIZE_COLUMNS, *sum_columns, "groups").schema
    aligned_df = (
        doc_rows.groupBy("run")
        .cogroup(contributions.groupBy("run"))
        .applyInArrow(_sum_contributions, schema)
    )
    return Alignment(aligned_df, _decode_pair_counts(partition_totals, partitioner))


def _load_encoder(file: str) -> Encoder:
    encoder = (
        ByteLevelEncoder(file, specials_as_text=True)
        if file.endswith(".json")
        else SentencePieceEncoder(file)
    )
    if len(encoder.token_bytes) > 1 << spills.ID_BITS:
        raise ValueError(f"{file} has more than 2^{spills.ID_BITS} ids")
    return encoder


def _build_spill_runs(
    documents: DataFrame,
    encoders: tuple[Encoder, Encoder],
    partitioner: spills.RadixPartitioner,
    spill_records: int,
) -> DataFrame:
    """Align the documents and emit one row per document and one per spill and `partition`.

    Document rows hold their index within the spill in `row`. Both row types hold the spill id in `run`.
    That id embeds the task's partition id, so the output must be materialized before use.
    """
    size_ddl = ", ".join(f"{name} long" for name in _SIZE_COLUMNS)
    run_ddl = "partition int, pairs binary, postings binary"
    schema = DataType.fromDDL(
        f"run long, row long, {size_ddl}, groups string, {run_ddl}"
    )
    schema.add("doc_id", documents.schema["doc_id"].dataType)
    arrow_schema = to_arrow_schema(schema)

    def make_batch(run_id: int, n_rows: int, **columns: object) -> pa.RecordBatch:
        columns = (
            {field.name: pa.nulls(n_rows, field.type) for field in arrow_schema}
            | columns
            | {"run": np.full(n_rows, run_id)}
        )
        return pa.RecordBatch.from_pydict(columns, arrow_schema)

    def emit_runs(run_id: int, buffer: spills.SpillBuffer) -> Iterator[pa.RecordBatch]:
        for partition, pairs, postings in buffer.runs():
            yield make_batch(
                run_id, 1, partition=[partition], pairs=[pairs], postings=[postings]
            )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = pa.array(
            [
                f"{n}{sep}"
                for n in range(max(len(e.token_bytes) for e in encoders))
                for sep in ",|;"
            ]
        )
        run_id = TaskContext.get().partitionId() << 32
        buffer = spills.SpillBuffer(partitioner)
        for batch in arrays.split_batches(batches, "text"):
            a, b = _tokenize(batch["text"], encoders)
            a_links, b_links, a_group_ends, b_group_ends = _align_tokens(a, b)
            group_offsets = np.searchsorted(a_group_ends, a.bounds)
            link_offsets = a.bounds + b.bounds - group_offsets
            yield make_batch(
                run_id,
                len(batch),
                row=buffer.rows + np.arange(len(batch)),
                doc_id=batch["doc_id"],
                groups=_serialize_groups(a, b, a_group_ends, b_group_ends, id_strings),
                **dict(
                    zip(
                        _SIZE_COLUMNS,
                        map(np.diff, (a.bounds, b.bounds, group_offsets, link_offsets)),
                    )
                ),
            )
            buffer.add(a.ids[a_links], b.ids[b_links], link_offsets)
            if buffer.records + _RECORDS_PER_ROW * buffer.rows >= spill_records:
                yield from emit_runs(run_id, buffer)
                run_id = run_id + 1
                buffer = spills.SpillBuffer(partitioner)
        yield from emit_runs(run_id, buffer)

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align_batches, schema
    )


def _tokenize(
    texts: pa.Array, encoders: tuple[Encoder, Encoder]
) -> list[TokenizedBatch]:
    """Tokenize with both encoders. Texts that do not round-trip through both get no tokens."""
    texts = texts.cast(pa.string()).fill_null("")
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
    )
    encoded = [(encoder, *encoder.encode(prefixed)) for encoder in encoders]
    decoded = (encoder.decode(ids, offsets) for encoder, ids, offsets in encoded)
    is_lossless = pc.and_(
        *(
            pc.equal(decoded_texts, prefixed.cast(pa.binary()))
            for decoded_texts in decoded
        )
    )
    is_lossless = is_lossless.to_numpy(zero_copy_only=False)
    tokenized = []
    for encoder, ids, offsets in encoded:
        ids = ids[np.repeat(is_lossless, np.diff(offsets))]
        tokenized.append(
            TokenizedBatch(
                ids,
                arrays.lengths_to_offsets(np.diff(offsets) * is_lossless),
                np.cumsum(encoder.token_lengths[ids]),
            )
        )
    return tokenized


def _align_tokens(
    a: TokenizedBatch, b: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the A and B token indices of each link, and the last A and B token indices of each group.

    The bytes between two adjacent token boundaries, from either tokenizer, fall within exactly one A token
    and one B token, so they define one link.
    """
    boundary_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    boundary_flags[a.ends] = 1
    boundary_flags[b.ends] += 2
    boundary_flags = boundary_flags[boundary_flags > 0]
    a_links = arrays.lengths_to_offsets(boundary_flags & 1)[:-1]
    b_links = arrays.lengths_to_offsets(boundary_flags >> 1)[:-1]
    shared_boundaries = np.flatnonzero(boundary_flags == 3)
    return a_links, b_links, a_links[shared_boundaries], b_links[shared_boundaries]


def _serialize_groups(
    a: TokenizedBatch,
    b: TokenizedBatch,
    a_group_ends: np.ndarray,
    b_group_ends: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Serialize each text's groups. `id_strings` is a lookup table of every id suffixed with `,`, `|` and `;`."""
    a_offsets = np.append(0, a_group_ends + 1)
    b_offsets = np.append(0, b_group_ends + 1)
    a_positions = np.arange(len(a.ids)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))
    b_positions = np.arange(len(b.ids)) + np.repeat(a_offsets[1:], np.diff(b_offsets))
    lookup_indices = np.empty(len(a.ids) + len(b.ids), np.uint32)
    lookup_indices[a_positions], lookup_indices[b_positions] = 3 * a.ids, 3 * b.ids
    lookup_indices[a_positions[a_group_ends]] += 1
    lookup_indices[b_positions[b_group_ends]] += 2
    data, offsets = arrays.flatten_bytes(id_strings.take(lookup_indices))
    return pc.ascii_rtrim(
        arrays.to_binary_array(data, offsets[a.bounds + b.bounds]).view(pa.string()),
        ";",
    )


def _merge_partition_runs(
    runs: DataFrame, n_runs: int, fan_in: int
) -> tuple[Callable[[Callable, str], DataFrame], DataFrame]:
    """Recursively merge each partition's runs, of which there are at most `n_runs`.

    Returns the `applyInArrow` method of a cogroup that pairs each branch (about `fan_in` runs) with its
    pair totals, and a DataFrame of per-partition totals.
    """
    n_branches = count_parts(n_runs, fan_in)
    branch = F.pmod(F.xxhash64("run"), F.lit(n_branches)).alias("branch")
    merged = runs.select("partition", branch, "pairs").groupBy("partition", "branch")
    if n_branches == 1:
        partition_totals = totals = materialize(
            merged.applyInArrow(
                _merge_final_runs, "partition int, run long, totals binary"
            )
        )
    else:
        merged = materialize(
            merged.applyInArrow(_merge, "partition int, run long, pairs binary")
        )
        apply_to_parents, partition_totals = _merge_partition_runs(
            merged, n_branches, fan_in
        )
        totals = materialize(
            apply_to_parents(
                _propagate_totals, "partition int, run long, totals binary"
            )
        )
    branches = (
        runs.select("*", branch)
        .groupBy("partition", "branch")
        .cogroup(totals.groupBy("partition", "run"))
    )
    return branches.applyInArrow, partition_totals


def _merge(runs: pa.Table) -> pa.Table:
    pairs = spills.merge(runs["pairs"].to_pylist())
    return pa.table(
        {
            "partition": runs["partition"][:1],
            "run": runs["branch"][:1],
            "pairs": [pairs],
        }
    )


def _merge_final_runs(runs: pa.Table) -> pa.Table:
    merged = _merge(runs)
    return merged.drop_columns("pairs").append_column(
        "totals", [[spills.add_max_counts(merged["pairs"][0].as_py())]]
    )


def _propagate_totals(runs: pa.Table, branch: pa.Table) -> pa.Table:
    totals = spills.decompress_columns(branch["totals"][0].as_py(), 3)
    run_totals = [
        spills.compress_columns(
            *spills.select_run_totals(
                totals, spills.decompress_columns(pairs.as_py(), 2)[0]
            )
        )
        for pairs in runs["pairs"]
    ]
    return runs.select(["partition", "run"]).append_column("totals", [run_totals])


def _compute_run_contributions(runs: pa.Table, branch: pa.Table) -> pa.Table:
    totals = spills.decompress_columns(branch["totals"][0].as_py(), 3)
    compressed_runs = zip(runs["pairs"], runs["postings"])
    sums = [
        spills.compute_contributions(totals, pairs.as_py(), postings.as_py())
        for pairs, postings in compressed_runs
    ]
    return pa.table({"run": runs["run"], "sums": sums})


def _sum_contributions(rows: pa.Table, shares: pa.Table) -> pa.Table:
    sums = np.zeros((2, len(rows)), np.int64)
    for compressed in shares["sums"].to_pylist():
        contribution = spills.decompress_columns(compressed, 2)
        sums[:, : contribution.shape[1]] += contribution
    n_best, count_sum = sums[:, rows["row"].to_numpy()]
    doc_columns = {name: rows[name] for name in ("doc_id", *_SIZE_COLUMNS)}
    return pa.table(
        doc_columns
        | {"n_best": n_best, "count_sum": count_sum, "groups": rows["groups"]}
    )


def _decode_pair_counts(
    partition_totals: DataFrame, partitioner: spills.RadixPartitioner
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for compressed in batch["totals"]:
                pairs, counts, max_counts = spills.decompress_columns(
                    compressed.as_py(), 3
                )
                columns = [*partitioner.ids(pairs), counts, counts == max_counts]
                yield pa.record_batch(columns, ["a_id", "b_id", "count", "is_best"])

    return partition_totals.mapInArrow(
        decode_batches, "a_id long, b_id long, count long, is_best boolean"
    )
