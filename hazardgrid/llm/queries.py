"""Queries that apply the corpus operators to the ``documents`` table in a data directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardgrid.joins import broadcast_if_small, join_large
from hazardgrid.llm import language, mixing, personal_data, pieces, quality, sharding
from hazardgrid.llm.columns import null_to_empty, with_struct_fields, word_count
from hazardgrid.llm.licenses import scan_licenses
from hazardgrid.llm.near_duplicates import find_near_duplicates
from hazardgrid.llm.span_patterns import PATTERN_KINDS
from hazardgrid.llm.token_counts import count_tokens
from hazardgrid.llm.weak_labels import generate_synthetic_examples
from hazardgrid.runtime import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long"

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB equivalent of ``near_duplicate_groups``. Compares all document pairs that share a bigram.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM worded)
    WHERE next_word IS NOT NULL OR n = 1
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY one, other)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with its declared schema."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(tokenizer_dir, name)


def plan_standard_mix(document_sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling source weights 5, 2, 1, in at most two epochs."""
    sizes = mixing.get_source_sizes(document_sizes)
    weights = dict(zip(sizes, cycle((5, 2, 1))))
    targets = mixing.allocate_budget(
        sizes, weights, 1.5 * sum(sizes.values()), max_passes=2
    )
    return mixing.plan_mix(document_sizes, targets)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return byte and token counts per document, flagging those with more than ``limit`` tokens."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard positions under ``plan_standard_mix``."""
    document_sizes = mixing.measure_documents(
        read_documents(spark, data_dir), word_count("text")
    )
    plan = plan_standard_mix(document_sizes)
    shard_position = F.concat_ws(":", "shard", "position")
    document_usage = (
        mixing.mix_sources(document_sizes, plan, key="key")
        .groupBy("key")
        .agg(
            (F.max("epoch") + 1).alias("copies"),
            F.array_join(F.sort_array(F.collect_list(shard_position)), ",").alias(
                "places"
            ),
        )
    )
    source_targets = create_small_table(
        spark,
        [(name, share.size, share.target) for name, share in plan.shares.items()],
        StructType.fromDDL("name string, source_size long, target double"),
    )
    return (
        join_large(document_sizes, document_usage, ["key"], "left")
        .fillna({"copies": 0, "places": ""})
        .join(
            broadcast_if_small(source_targets, len(plan.shares)),
            F.expr("source <=> name"),
        )
        .selectExpr(
            "key AS doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "places",
        )
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = pieces.load_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = with_struct_fields(
        read_documents(spark, data_dir), pieces.round_trip("text", model)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality result, using rules learned from ``labels``."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")
    results = quality.evaluate_quality(
        documents, quality.learn_quality_rules(documents, labels)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses detected in it."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "license_dice",
        "cast(size(license_matches) AS long) AS n_matches",
        "array_join(sort_array(array_distinct(license_matches.license)), ',') AS licenses",
    )


def stable_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    content = null_to_empty("text").cast("binary")
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.shard_id(manifest, "doc_id", n_shards + 1)
    return sharding.assign_shards(manifest, n_shards).withColumn(
        "grown_shard", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigrams have Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=2, similarity=0.8
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out)
    identifier = language.train_identifier(documents.filter("NOT held_out"))
    return language.identify_languages(documents, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's regex PII matches, and all detected ``spans``."""
    documents = read_documents(spark, data_dir)
    model = personal_data.train_span_tagger(generate_synthetic_examples(documents))
    pattern_spans = F.filter("personal_data", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    return personal_data.find_personal_data(documents, model).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
