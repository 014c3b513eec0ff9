"""Jobs that run the corpus operators on a directory of tables with production parameters.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
The jobs return digests instead of large outputs; call the operators for the ids, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from ringback.llm import (
    bpe,
    hidden_markov,
    language,
    near_duplicates,
    packing,
    quality,
    search,
    similar_vectors,
    warc,
)
from ringback.sources.workspace import resolve_output_dir

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicates.group_near_duplicates(
        read_corpus_table(spark, tables_dir, "documents")
    )


def token_round_trips(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again.

    Returns ``n_tokens`` and the SHA-256 digests of the token ids and decoded bytes per document.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    encoded = bpe.encode_texts(
        docs, tokenizer_file(RANKS_FILE, tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, training on the two thirds that are not ``held_out``."""
    docs = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = language.train_languages(docs.where(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 20 matches by inner product for each embedding whose id is divisible by 20."""
    vectors = search.quantize(read_corpus_table(spark, tables_dir, "embeddings"))
    return search.top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors)


def packed_sequences(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences; return one row per segment with its position."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    return packing.pack_documents(docs, path, keep_ids=False)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov model, holding out one seventh from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    scores = hidden_markov.score_documents(docs, training=~held_out)
    return scores.withColumn("training", held_out).withColumnRenamed(
        "training", "held_out"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels that are not ``held_out``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    model = quality.train_quality(docs, labels.where(~_is_in_fold(1, of=3)))
    return quality.score_quality(docs, model).select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    return similar_vectors.group_similar_vectors(
        read_corpus_table(spark, tables_dir, "embeddings")
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, with revisit records for duplicates, and read back metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    warc.write_archives(
        warc.build_page_chunks(read_corpus_table(spark, tables_dir, "pages")),
        archive_dir,
    )
    records = warc.describe_records(
        warc.read_chunks(spark, archive_dir, keep_data=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id yields null, so neither in nor out."""
    return crc32(col("doc_id").cast("string")) % of == fold
