"""Predefined queries that run the corpus operators on `documents`, `benchmark` and `labels`.

Each query returns one row per document, with digests in place of texts and lists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tripmart.llm.class_model import score_texts, train_class_model
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.frames import held_out, read_table, store
from tripmart.llm.language_id import identify_languages, train_language_models
from tripmart.llm.mixing import cyclic_weights, plan_mix, word_count
from tripmart.llm.repeated_spans import remove_repeated_spans
from tripmart.llm.repetition import apply_repetition_rules
from tripmart.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tripmart.llm.sharding import shard_documents
from tripmart.llm.simhash import near_duplicate_groups
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2
SHARDS = 24


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = apply_repetition_rules(docs).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return metrics.select(
        *leading_cols, *[name for name in metrics.columns if name not in leading_cols]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a digest of regex matches."""
    kinds = tuple(pattern.kind for pattern in SECRET_PATTERNS)

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = format_spans(f"filter(secrets, s -> s.kind IN {kinds})")
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings duplicated in the corpus."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word overlap with the benchmark, by 10-gram or whole-item match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_distance=2).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    holdout = held_out(5, 0)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~holdout))
    ).select(
        "doc_id",
        holdout.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a word-class model fit with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    holdout = held_out(5, 1)
    model = train_class_model(docs.filter(~holdout))
    return score_texts(docs, model).select(
        "doc_id",
        holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = store(docs.select("doc_id", "source", word_count().alias("size"))).df
    weights = cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return plan_mix(doc_sizes, weights, MIX_SCALE, MAX_COPIES, col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return shard_report(read_table(spark, data_dir, "documents"))


def shard_report(docs: DataFrame) -> DataFrame:
    """Return the shard and slot assigned to each row.

    `law` records that shards are balanced by bytes. Changing the shard count reassigns the rows,
    so `grown_shard` cannot be known in advance and is always null.
    """
    return shard_documents(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    holdout = held_out(4, 2)
    predictions = identify_languages(docs, train_language_models(docs.filter(~holdout)))
    return predictions.select("doc_id", holdout.alias("held_out"), "lang_pred", "score")
