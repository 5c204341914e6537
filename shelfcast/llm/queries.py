"""Queries that run each corpus operator on a directory of tables, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import word_count
from shelfcast.llm.decontamination import measure_contamination
from shelfcast.llm.language import fit_language_model, identify_language
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import cyclic_weights, allocate_source_tokens
from shelfcast.llm.near_duplicates import Similarity, group_near_duplicates
from shelfcast.llm.passages import remove_repeated_passages
from shelfcast.llm.pii import DISCOVERED, SEED_KINDS, find_personal_data
from shelfcast.llm.quality import fit_quality_model, judge_quality, rule_statistics
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from shelfcast.sources.sinks import write_intermediate_table
from shelfcast.sources.tables import Tables

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOXIC_SCORE = 0.7
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a source mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = write_intermediate_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        "sizes",
    )
    allocations_df = allocate_source_tokens(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHT_CYCLE)
    )
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    counts_df = rule_statistics(_read_document_texts(spark, data_dir)).drop("text")
    stats_df = write_intermediate_table(counts_df, "rule-statistics")
    model = fit_quality_model(stats_df, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = judge_quality(stats_df, model)
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a third of the labels."""
    docs = _read_document_texts(spark, data_dir)
    is_holdout = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        _format_spans(F.col("passages"), "start", "end").alias("passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by rule, falling back to a model trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = filter_urls(
        pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50+ words and its text with later copies removed."""
    return remove_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        "n_repeated_words",
        "n_removed_words",
        _format_spans(F.col("repeated"), "start", "end").alias("repeated"),
        _format_spans(F.col("removed"), "start", "end").alias("removed"),
        "text",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(
            _format_spans(filter_spans(*SEED_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.size(filter_spans(DISCOVERED)).cast("long").alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    model = fit_language_model(docs.filter(~is_holdout))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
        "accepted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and flag contaminated documents."""
    contamination_df = measure_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return group_near_duplicates(
        _read_document_texts(spark, data_dir), similarity
    ).drop("doc")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions and license template matches."""
    mentioned_labels = F.sort_array(F.array_distinct("mentions.label"))
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.position").alias("first_word"),
        F.array_max("mentions.position").alias("last_word"),
        F.array_join(mentioned_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(span_strings, ",")
