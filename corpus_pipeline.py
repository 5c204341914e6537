"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the output of the previous stage. All stages except the last preserve the input
columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common.batches import configure_arrow_batch_size
from shelfcast.llm.common.expressions import word_count
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import drop_unknown_languages, fit_language_model
from shelfcast.llm.mixing import (
    cyclic_weights,
    allocate_source_tokens,
    build_mixed_corpus,
)
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pii import redact_personal_data
from shelfcast.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from shelfcast.sources.sinks import scratch_tables, write_intermediate_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts clearly in other languages.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from
    training.
    """
    configure_arrow_batch_size(spark)
    return drop_unknown_languages(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows are reduced to one. Rows with no words or no id are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the ``benchmark`` table.

    Texts with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept and null texts stay null."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, with one row per document and ``epoch``.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    sized_docs = docs.withColumn("size", word_count(F.col("text")))
    return build_mixed_corpus(
        allocate_source_tokens(sized_docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_intermediate_table(final_stage(spark, docs, sf_dir), "corpus")
