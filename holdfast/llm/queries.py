"""Corpus operators with their production settings, exposed as `(spark, data_dir)` functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from holdfast.llm.batches import text_or_empty
from holdfast.llm.corpus import is_held_out, read_corpus, read_documents
from holdfast.llm.embedding_dedup import find_near_duplicate_vectors
from holdfast.llm.language import fit_language_model
from holdfast.llm.minhash import MinHash, find_near_duplicates
from holdfast.llm.packing import split_into_pieces, pack
from holdfast.llm.piece_codec import PieceCodec
from holdfast.llm.quality import fit_quality_model, text_statistics
from holdfast.llm.secret_scan import BASE_RULES, ScanCache
from holdfast.llm.sharding import assign_shards
from holdfast.llm.tokens import TextTokenizer, resolve_tokenizer_path
from holdfast.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table
from holdfast.sources.scratch import materialize, new_scratch_path

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
MIN_QUALITY = 0.3
NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PAD_TOKEN_ID = 0
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching rule, falling back to its aliases' rules."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on non-held-out labels."""
    doc_stats = materialize(text_statistics(read_documents(spark, data_dir)))
    model = fit_quality_model(
        doc_stats, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return model.score_statistics(doc_stats).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have at least 85% Jaccard similarity."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(min_percent=85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest for base rules, spans for all rules."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    scan_cache = ScanCache(spark, new_scratch_path(spark, "ledger"))
    scan_cache.scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_cache.findings(docs).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions = fit_language_model(docs.where(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are byte-balanced, so cannot grow in place."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_corpus(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, NUM_SHARDS, keep=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces and assign each piece a training sequence and offset."""
    tokenizer = TextTokenizer.load(
        resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    )
    pieces = split_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=False
    )
    return pack(pieces, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    codec = PieceCodec.load(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
