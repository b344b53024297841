"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except
the last return only the columns of the `documents` table. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER DESTINATION
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from holdfast.llm.corpus import (
    DOCUMENT_COLUMNS,
    is_held_out,
    read_corpus,
    read_documents,
)
from holdfast.llm.language import UNDETERMINED, fit_language_model
from holdfast.llm.minhash import MinHash, drop_near_duplicates
from holdfast.llm.packing import write_sequences
from holdfast.llm.quality import fit_quality_model, text_statistics
from holdfast.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIN_QUALITY,
    PAD_TOKEN_ID,
    SEQUENCE_TOKENS,
    WORD_VOCABULARY_FILE,
    packing_plan,
)
from holdfast.llm.secret_scan import MASK, ScanCache
from holdfast.llm.tokens import TextTokenizer, resolve_tokenizer_path
from holdfast.session import start_session
from holdfast.sources.folder import repartition_if_few_files, get_table_path
from holdfast.sources.scratch import new_scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below `MIN_QUALITY`, using a classifier trained on the corpus labels.

    Null text is scored as an empty string, and duplicate rows get the same score.
    """
    labels = read_corpus(spark, sf_dir, "labels").where(~is_held_out())
    model = fit_quality_model(text_statistics(read_documents(spark, sf_dir)), labels)
    scored = model.score_texts(_select_documents(docs), DOCUMENT_COLUMNS)
    return scored.where(col("score") >= MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or ties between two corpus languages."""
    model = fit_language_model(read_documents(spark, sf_dir).where(~is_held_out()))
    predicted = model.predict(_select_documents(docs), DOCUMENT_COLUMNS)
    is_identified = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    return predicted.where(is_identified).select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Rows with no words or a null id are always kept. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(_select_documents(docs), MinHash.at(80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the masked rows. Other rows are unchanged."""
    docs = _select_documents(docs)
    scan_cache = ScanCache(spark, new_scratch_path(spark, "ledger"))
    scan_cache.scan(docs)
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return scan_cache.redact(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token chunks and assign each to a sequence. Null text counts as empty."""
    return packing_plan(_select_documents(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packing plan."""
    return _run_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, destination: str) -> None:
    """Write the cleaned `documents`, the `sequences` of their token ids, and the `pieces` table."""
    tokenizer = TextTokenizer.load(resolve_tokenizer_path(WORD_VOCABULARY_FILE))
    _run_stages(STAGES[:-1], spark, sf_dir).write.parquet(
        get_table_path(destination, "documents")
    )
    cleaned = read_documents(spark, destination)
    write_sequences(
        cleaned,
        tokenizer,
        destination,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        PAD_TOKEN_ID,
    )


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each stage's output to shared storage, then delete its scratch tables."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_few_files(docs.select(*DOCUMENT_COLUMNS), "doc_id")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("corpus_folder")
    parser.add_argument("destination")
    given = parser.parse_args()
    export(start_session("corpus"), given.corpus_folder, given.destination)
