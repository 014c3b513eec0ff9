"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves the input
columns, including any extra ones. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ringback.llm import language, near_duplicates, packing, quality, secrets
from ringback.llm.queries import TOKENIZER_FILE, read_corpus_table, tokenizer_file
from ringback.sources.workspace import materialize

# Unknown languages score near 0, while a short text matching four languages equally scores 0.25.
MIN_LANGUAGE_SCORE = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``, including null/empty texts."""
    model = quality.train_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = quality.score_quality(_nest_document(docs), model)
    return scored_df.where(col("predicted") == 1).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    A document's own ``lang`` may be null and is left unchanged. If every ``lang`` is null, there is
    no training data, so only documents without letters are dropped.
    """
    languages = language.train_languages(docs)
    if not languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(_nest_document(docs), languages)
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping each group's lowest id. Rows without words or an id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows without secrets are unchanged."""
    redacted_df = secrets.redact_secrets(
        _nest_document(docs), secrets.frequent_words(docs)
    )
    document = col("document")
    text = col("redacted")
    updated = document.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    result = when(text != col("text"), updated).otherwise(document)
    return redacted_df.withColumn("document", result).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return chunks with ids; null text is empty."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER_FILE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in ``document`` so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
