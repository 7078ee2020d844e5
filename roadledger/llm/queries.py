"""Queries that run the operators with production parameters on the Parquet tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.alignment import align_tokenizers
from roadledger.llm.chat import format_chats
from roadledger.llm.forest import find_nearest_neighbours
from roadledger.llm.frames import byte_count
from roadledger.llm.jaccard import cluster_near_duplicates
from roadledger.llm.language import identify_languages, train_language_model
from roadledger.llm.mixing import mix_sources
from roadledger.llm.packing import pack_pieces
from roadledger.llm.quality import score_quality, train_quality_model
from roadledger.llm.repeats import decode_kept_text, remove_repeats
from roadledger.llm.style_tree import extract_main_text
from roadledger.llm.token_files import read_token_files, write_token_files
from roadledger.llm.tokens import tokenize_documents
from roadledger.llm.voronoi import quantise_embeddings, top_inner_products
from roadledger.sources.parquet import scan_table
from roadledger.sources.workspace import new_output_dir

SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS, MIX_BUDGET = (3, 1, 2), 1.5


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return scan_table(spark, f"{data_dir}/{table}.parquet").select(*columns)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE definition used for sequence packing."""
    return tokenizer_file("word_bpe_49k.json", tokenizer_dir)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold` out of `num_folds`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal statistics and remaining `text`."""
    cleaned_df = remove_repeats(
        read(spark, data_dir, "documents", "doc_id", "text"), min_length=400
    )
    stats_df = cleaned_df.select(
        "doc_id",
        byte_count("text").alias("n_bytes"),
        (byte_count("text") - byte_count("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
        "kept",
    )
    return decode_kept_text(stats_df)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.75 on five-word shingles."""
    clusters_df = cluster_near_duplicates(
        read(spark, data_dir, "documents", "doc_id", "text"), 0.75, shingle_words=5
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every hundredth embedding, by Euclidean distance."""
    embeddings_df = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return find_nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % 100 == 0), embeddings_df, k=10
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, with components in 256ths."""
    vectors_df = quantise_embeddings(
        read(spark, data_dir, "embeddings", "vec_id", "embedding"), scale=256
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the `held_out` fold (20%)."""
    docs_df = read(spark, data_dir, "documents", "doc_id", "text")
    is_held_out = in_fold(5, 0)
    model = train_quality_model(
        docs_df,
        read(spark, data_dir, "labels", "doc_id", "quality").filter(~is_held_out),
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "key_passage"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text after a minimum-cost repair of its roles."""
    return format_chats(
        read(spark, data_dir, "conversations", "conv_id", "turn", "role", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold (25%)."""
    docs_df = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        docs_df.drop("lang"), train_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs_df = read(spark, data_dir, "documents", "doc_id", "text")
    pieces_df = tokenize_documents(
        docs_df, word_tokenizer_file(tokenizer_dir), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(
        read(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a mix of 150% of the corpus, using each word at most twice."""
    mix_df = mix_sources(
        read(spark, data_dir, "documents", "doc_id", "text", "source"),
        SOURCE_WEIGHTS,
        MIX_BUDGET,
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and include a digest of the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    a_file, b_file = (
        tokenizer_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    alignment = align_tokenizers(
        read(spark, data_dir, "documents", "doc_id", "text"),
        a_file,
        b_file,
        hash_groups,
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each one's offset, length and checksum."""
    docs_df = read(spark, data_dir, "documents", "doc_id", "text")
    path = path or new_output_dir(spark, "tokens")
    write_token_files(
        docs_df, path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
