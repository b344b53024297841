"""Incremental secret scanning over versioned texts, with a cache so no text is scanned twice.

Every version of every path is identified by the SHA-256 of its text (the `blob` column). The scan
cache has one row per scanned (blob, rule version) pair, whether or not anything matched. A scan
processes only the pairs missing from the cache: new blobs, and all blobs for a new or changed rule.
Only built-in Spark functions are used, and the cache stores match offsets, never the secrets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from holdfast.llm.batches import column, text_or_empty
from holdfast.operators.frames import from_records
from holdfast.operators.skew import broadcast_if_small, fits_broadcast
from holdfast.sources import files
from holdfast.sources.scratch import materialize

MASK = "[SECRET]"
SCAN_CACHE_SCHEMA = (
    "blob binary, rule_version string, found array<struct<start: long, end: long>>"
)
_SPANS_SCHEMA = "array<struct<start: long, rule_no: int, end: long, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex `pattern`.

    The pattern must not produce empty matches. A match is dropped if its `value_group` has fewer
    than `min_value_length` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so that changing the rule invalidates its cached findings."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Adds PEM private keys, JSON web tokens, and credentials embedded in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


def content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class ScanCache:
    """An append-only Parquet table with `SCAN_CACHE_SCHEMA` at `path`, which need not exist yet.

    Each row depends only on its blob and rule, so duplicates written by a failed or concurrent
    scan are harmless. Null text is treated as an empty string throughout.
    """

    spark: SparkSession
    path: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return the cache entries for the current rule versions."""
        if not files.exists(self.spark, self.path):
            return from_records(self.spark, [], StructType.fromDDL(SCAN_CACHE_SCHEMA))
        cache_df = self.spark.read.schema(SCAN_CACHE_SCHEMA).parquet(self.path)
        return cache_df.where(col("rule_version").isin(self._versions))

    def unseen(self, versions: DataFrame) -> DataFrame:
        """Return (blob, missing) for each blob in `versions` that has uncached rule versions."""
        blobs = versions.select(content_hash(text_or_empty()).alias("blob")).distinct()
        cache_df = self.entries()
        if not cache_df.isEmpty():
            blobs = materialize(blobs)
            cache_df = _prefilter_by_hash(cache_df, blobs)
        scanned_df = cache_df.groupBy("blob").agg(
            collect_set("rule_version").alias("done")
        )
        required = lit(self._versions)
        return (
            blobs.join(scanned_df, "blob", "left")
            .select(
                "blob",
                coalesce(array_except(required, "done"), required).alias("missing"),
            )
            .where(size("missing") > 0)
        )

    def scan(self, versions: DataFrame) -> None:
        """Scan and cache new (blob, rule) pairs in `versions`, which only needs a `text` column."""
        unseen_df = materialize(self.unseen(versions))
        if unseen_df.isEmpty():
            return
        text = text_or_empty()
        texts = versions.select(content_hash(text).alias("blob"), text.alias("text"))
        if not self.entries().isEmpty():
            texts = _prefilter_by_hash(texts, unseen_df.select("blob"))
        pending_df = texts.dropDuplicates(["blob"]).join(unseen_df, "blob")
        self._scanned(pending_df).write.mode("append").parquet(self.path)

    def findings(
        self, versions: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns and match `spans` for each row of already scanned `versions`.

        Spans are zero-based, end-exclusive code point offsets, ordered by start, then by rule.
        Duplicate rows each get their spans, and a `keep` column named `spans` is replaced.
        """
        rule_no = (array_position(lit(self._versions), col("rule_version")) - 1).cast(
            "int"
        )
        kind = get(lit([rule.kind for rule in self.rules]), rule_no)
        spans = transform(
            "found", lambda s: struct(s["start"], rule_no, s["end"], kind)
        )
        spans_by_blob = materialize(
            self.entries()
            .where(size("found") > 0)
            .groupBy(col("blob").alias("_blob"))
            .agg(
                sort_array(flatten(collect_set(spans.cast(_SPANS_SCHEMA)))).alias(
                    "spans"
                )
            )
        )
        payload = struct([column(name) for name in keep if name.lower() != "spans"])
        return (
            versions.select(
                payload.alias("_row"), content_hash(text_or_empty()).alias("_blob")
            )
            .join(broadcast_if_small(spans_by_blob), "_blob", "left")
            .select(
                "_row.*", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
            )
        )

    def redact(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Replace each matched region of `text` with `mask` in already scanned `docs`.

        All rows and other columns are preserved, and null text stays null.
        """
        packed = docs.select(
            "text", struct([column(name) for name in docs.columns]).alias("row")
        )
        findings = self.findings(packed, ["row"])
        text = col("row.text")
        masked = when(
            size("spans") > 0, _mask_spans(text, col("spans"), mask)
        ).otherwise(text)
        return findings.select(
            col("row").withField("text", masked).alias("row")
        ).select("row.*")

    @property
    def _versions(self) -> list[str]:
        return [rule.version for rule in self.rules]

    def _scanned(self, pending_df: DataFrame) -> DataFrame:
        """Compute cache entries from (blob, text, missing) rows, reusing the input partitioning.

        Spark's regex functions do not return match offsets, so each end offset is computed as the
        running total of the lengths of the matches and the gaps before them.
        """
        rule_results = [
            when(
                array_contains("missing", rule.version),
                struct(
                    lit(rule.version).alias("rule_version"),
                    _matches(rule).alias("matches"),
                ),
            )
            for rule in self.rules
        ]
        key_cols = ["blob", "rule_version"]
        window = Window.partitionBy(key_cols).orderBy("match_no")
        span = struct((col("end") - col("match.length")).alias("start"), "end")
        return (
            pending_df.select("blob", inline(array_compact(array(rule_results))))
            .select(*key_cols, posexplode_outer("matches").alias("match_no", "match"))
            .withColumn(
                "end", F.sum(col("match.gap") + col("match.length")).over(window)
            )
            .groupBy(key_cols)
            .agg(
                sort_array(collect_list(when(col("match.counts"), span))).alias("found")
            )
        )


def _prefilter_by_hash(df: DataFrame, blobs: DataFrame) -> DataFrame:
    """Semi-join `df` to the materialized `blobs` before a shuffle, if they fit in a broadcast."""
    return (
        df.join(broadcast(blobs), "blob", "left_semi") if fits_broadcast(blobs) else df
    )


def _matches(rule: Rule) -> Column:
    """Return a (gap, length, counts) struct per match in `text`, or null if nothing matches.

    `gap` is the number of characters since the previous match, and `counts` is whether the match
    meets the rule's minimum value length.
    """

    def build_match_struct(gap: Column, match: Column) -> Column:
        is_valid = lit(True)
        if rule.min_value_length:
            value = regexp_extract(match, rule.pattern, rule.value_group)
            is_valid = length(value) >= rule.min_value_length
        lengths = [length(gap).alias("gap"), length(match).alias("length")]
        return when(match.isNotNull(), struct(*lengths, is_valid.alias("counts")))

    gaps = split("text", rule.pattern)
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    return when(
        col("text").rlike(rule.pattern), zip_with(gaps, matches, build_match_struct)
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` in `text` with `mask`, merging spans that overlap.

    With starts and ends sorted independently, unmasked text lies between an end and the next start.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(spans["start"], array(length(text)))

    def apply_mask(characters: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.slice(
                characters, start.cast("int") + 1, (end - start).cast("int")
            )
            return when(end >= start, array_join(segment, ""))

        return array_join(zip_with(starts, ends, extract_segment), mask)

    # Split the text once to keep the cost linear; each substring call would rescan from the start.
    return transform(array(split(text, "")), apply_mask)[0]
