"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return the `documents` schema: `doc_id`, `text`, `lang`, `source` and `n_chars`. Other columns
are dropped. Every stage accepts empty input and null or duplicate `doc_id` values. A null `source`
is treated as a separate source, and texts are never truncated on read.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.jaccard import keep_first_per_cluster
from roadledger.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from roadledger.llm.mixing import mix_sources, expand_mix
from roadledger.llm.packing import pack_pieces
from roadledger.llm.queries import (
    MIX_BUDGET,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    word_tokenizer_file,
)
from roadledger.llm.repeats import remove_passages
from roadledger.llm.tokens import tokenize_documents
from roadledger.sources.parquet import scan_table
from roadledger.sources.workspace import materialize, staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null `lang` with the prediction.

    The model is trained on the documents that have a `lang`. If there are none, language identification
    is skipped and only documents with no letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    predictions_df = identify_languages(docs.select(*COLUMNS), model)
    identified_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each class of near duplicates, one with its least `doc_id`. Wordless texts are no class."""
    return keep_first_per_cluster(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or of 400 bytes, and drop documents left blank as a result.

    Null and empty texts are kept. Duplicate rows count as repeats of each other, so long ones are both dropped.
    """
    cleaned_df = remove_passages(docs.select(*COLUMNS))
    return _recompute_n_chars(
        cleaned_df.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Copies keep their `doc_id`; texts with no words are never sampled."""
    return _recompute_n_chars(
        expand_mix(mix_sources(docs.select(*COLUMNS), SOURCE_WEIGHTS, MIX_BUDGET))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk's token `ids` with its `sequence_id` and `offset`."""
    chunks_df = tokenize_documents(docs, word_tokenizer_file(), SEQUENCE_LENGTH)
    return pack_pieces(chunks_df, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging each output as Parquet in the shared directory.

    Each intermediate output is deleted as soon as the next one has been written.
    """
    docs = scan_table(spark, f"{sf_dir}/documents.parquet")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with ExitStack() as staging_stack:
        for stage in cleaning_stages:
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(
                    staged(spark, stage(spark, docs, sf_dir))
                )
        return materialize(packing_stage(spark, docs, sf_dir))
