"""Helpers for annotating documents while preserving other columns and minimizing text shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import uniform_hash

BLOOM_FILTER_WORDS_CONF_KEY = "spark.shelfcast.keyFilterWords"
_FILTER_WORDS = 1 << 20


def document_key() -> Column:
    """Build the composite key ``doc``, which is usable even if ``doc_id`` is null or duplicated.

    Rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    ).alias("doc")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names."""
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: F.col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting any with the same names."""
    temp_name = unique_column_name(df, "record")
    return flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


class KeyBloomFilter:
    """A Bloom filter on a table's join keys, used to prune the other side before the shuffle.

    The filter is broadcast as a table of at most 2**20 64-bit words regardless of key count,
    which suits about 20 million keys. More keys increase the false positive rate, which slows the
    join but does not change its result. Raise ``spark.shelfcast.keyFilterWords`` to enlarge it.
    """

    def __init__(self, df: DataFrame, *columns: str) -> None:
        self._words = int(
            df.sparkSession.conf.get(BLOOM_FILTER_WORDS_CONF_KEY, str(_FILTER_WORDS))
        )
        self._columns = columns
        word_index, bitmask = self._address(columns)
        self._table = df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )

    def passing(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return all rows whose key is in the table, plus possible false positives.

        ``key_cols`` defaults to the column names the filter was built on.
        """
        return self._probe(df, key_cols, "left_semi")

    def failing(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely not in the table."""
        return self._probe(df, key_cols, "left_anti")

    def _probe(
        self, df: DataFrame, key_cols: Sequence[Column | str], how: str
    ) -> DataFrame:
        word_index, bitmask = self._address(key_cols or self._columns)
        temp_names = unique_column_name(df, "word"), unique_column_name(df, "bits")
        all_bits_set = bitmask.bitwiseAND(F.bitwise_not(temp_names[1])) == 0
        filter_df = F.broadcast(self._table.toDF(*temp_names))
        return df.join(
            filter_df, (word_index == F.col(temp_names[0])) & all_bits_set, how
        )

    def _address(self, key_cols: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key_cols)
        one = F.lit(1).cast("long")
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int")
            )
            for shift in (52, 58)
        )
        return F.pmod(key_hash, F.lit(self._words)), first_bit.bitwiseOR(second_bit)


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join documents to a materialized table with at most one row per ``doc``.

    Unmatched documents get nulls. Only documents that pass the Bloom filter are shuffled; the
    rest bypass the join.
    """
    key_col = unique_column_name(docs, "doc")
    struct_col = unique_column_name(docs, "facts")
    attribute_cols = [name for name in attributes.columns if name != "doc"]
    packed_attributes = attributes.select(
        F.col("doc").alias(key_col), F.struct(*attribute_cols).alias(struct_col)
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    bloom_filter = KeyBloomFilter(attributes, "doc")
    joined_docs = (
        bloom_filter.passing(keyed_docs, key_col)
        .join(packed_attributes, key_col, "left")
        .drop(key_col)
    )
    unmatched_docs = (
        bloom_filter.failing(keyed_docs, key_col)
        .drop(key_col)
        .withColumn(struct_col, F.lit(None))
    )
    return flatten_struct(joined_docs.union(unmatched_docs), struct_col)


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Deterministically sample up to ``limit`` rows by taking the lowest key hashes.

    Expects narrow rows and a unique key.
    """
    sample_hash = uniform_hash(*key_cols)
    # Pre-filter so that each task does not send ``limit`` rows to the final sort.
    oversample_fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < oversample_fraction)
        .orderBy(sample_hash, *key_cols)
        .limit(limit)
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn("n_chars", F.length("text").cast("long"))
