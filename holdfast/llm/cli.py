"""Command-line corpus jobs over Parquet tables: `python -m holdfast.llm JOB --option ...`.

Each job writes to a destination that must not already exist and does not modify its inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from holdfast.commands import CommandLine
from holdfast.llm.embedding_dedup import find_near_duplicate_vectors
from holdfast.llm.fingerprints import WeightedSampler
from holdfast.llm.language import fit_language_model
from holdfast.llm.minhash import MinHash, drop_near_duplicates
from holdfast.llm.packing import write_sequences
from holdfast.llm.piece_codec import PieceCodec
from holdfast.llm.quality import fit_quality_model, text_statistics
from holdfast.llm.queries import PAD_TOKEN_ID, SEQUENCE_TOKENS
from holdfast.llm.secret_scan import ScanCache
from holdfast.llm.sharding import write_shards
from holdfast.llm.tokens import TextTokenizer
from holdfast.llm.url_filter import filter_urls
from holdfast.sources.folder import repartition_if_few_files
from holdfast.sources.scratch import materialize


def judge_urls(spark, pages, rules, destination, redirects=None):
    """Allow or block each page based on the rules matching its URL or its aliases."""
    rules_df = spark.read.csv(rules, header=True)
    redirects_df = spark.read.parquet(redirects) if redirects else None
    filter_urls(_read_parquet(spark, pages), rules_df, redirects_df).write.parquet(
        destination
    )


def score_quality(spark, documents, labels, destination):
    """Train on the labelled documents and predict each document's probability of good quality."""
    stats_df = materialize(text_statistics(_read_parquet(spark, documents)))
    model = fit_quality_model(stats_df, spark.read.parquet(labels))
    model.score_statistics(stats_df).write.parquet(destination)


def identify_languages(spark, documents, examples, destination):
    """Train a language classifier on the examples and predict each document's language."""
    model = fit_language_model(_read_parquet(spark, examples))
    model.predict(_read_parquet(spark, documents)).write.parquet(destination)


def dedup(spark, documents, destination, min_percent=80):
    """Keep one document per near-duplicate cluster, preserving all columns."""
    minhash = MinHash.at(min_percent)
    drop_near_duplicates(_read_parquet(spark, documents), minhash).write.parquet(
        destination
    )


def link_embeddings(spark, embeddings, destination, min_cosine=0.93):
    """Compute each vector's near-duplicate count within its label and its cluster id."""
    find_near_duplicate_vectors(
        spark.read.parquet(embeddings), min_cosine
    ).write.parquet(destination)


def fingerprint(spark, documents, destination):
    """Compute a signature per document for estimating weighted Jaccard similarity."""
    WeightedSampler().fingerprint(_read_parquet(spark, documents)).write.parquet(
        destination
    )


def scan_secrets(spark, documents, ledger, destination):
    """Write the rows that contain secrets, with the matched spans and all columns except text."""
    docs_df = _read_parquet(spark, documents)
    cache = ScanCache(spark, ledger)
    cache.scan(docs_df)
    findings_df = cache.findings(docs_df, docs_df.drop("text").columns)
    findings_df.where(size("spans") > 0).write.parquet(destination)


def mask_secrets(spark, documents, ledger, destination):
    """Copy all rows with their secrets masked."""
    docs_df = _read_parquet(spark, documents)
    cache = ScanCache(spark, ledger)
    cache.scan(docs_df)
    cache.redact(docs_df).write.parquet(destination)


def encode(spark, documents, model, destination):
    """Encode each text as SentencePiece token ids."""
    PieceCodec.load(model).encode_texts(_read_parquet(spark, documents)).write.parquet(
        destination
    )


def decode(spark, encoded, model, destination):
    """Decode SentencePiece token ids back into text."""
    PieceCodec.load(model).decode_ids(_read_parquet(spark, encoded)).write.parquet(
        destination
    )


def pack(
    spark,
    documents,
    vocabulary,
    end_id,
    destination,
    capacity=SEQUENCE_TOKENS,
    pad_id=PAD_TOKEN_ID,
):
    """Pack token ids into training sequences and record the location of each document chunk."""
    tokenizer = TextTokenizer.load(vocabulary)
    write_sequences(
        _read_parquet(spark, documents),
        tokenizer,
        destination,
        capacity,
        end_id,
        pad_id,
    )


def shard(spark, documents, shards, destination):
    """Split the documents into shard directories of roughly equal byte size."""
    write_shards(spark.read.parquet(documents), shards, destination)


JOBS = (
    judge_urls,
    score_quality,
    identify_languages,
    dedup,
    link_embeddings,
    fingerprint,
    scan_secrets,
    mask_secrets,
    encode,
    decode,
    pack,
    shard,
)

_OPTIONS = {
    "documents": {"help": "a table with doc_id and text"},
    "destination": {"help": "the folder to write to"},
    "pages": {"help": "a table with page_id, url and html"},
    "rules": {"help": "a CSV file with the header verdict,host,path"},
    "redirects": {"help": "a table of the crawler's redirects, with source and target"},
    "labels": {"help": "a table with doc_id and quality, 1 for good and 0 for poor"},
    "examples": {"help": "a table with doc_id, text and lang"},
    "min_percent": {
        "type": int,
        "help": "the overlap of shingles that links texts, 70 to 100",
    },
    "embeddings": {"help": "a table with vec_id, embedding and label"},
    "min_cosine": {"type": float, "help": "the cosine that links vectors"},
    "ledger": {
        "help": "the folder that remembers what was scanned; keep it between runs"
    },
    "model": {"help": "a SentencePiece BPE model file"},
    "encoded": {"help": "a table with doc_id and ids"},
    "vocabulary": {"help": "a JSON file of the tokenizers library"},
    "end_id": {"type": int, "help": "the id that follows each document"},
    "pad_id": {"type": int, "help": "the id that fills up a sequence"},
    "capacity": {"type": int, "help": "the tokens in a sequence"},
    "shards": {"type": int, "help": "the number of shards"},
}


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine("holdfast.llm", "Jobs that prepare text corpora.", JOBS, _OPTIONS).run(
        argv
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_few_files(spark.read.parquet(path))
