"""Validation of raw export files against the model's input schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import text
from shelfcast.model.features import CATEGORICAL_COLUMNS, LEAKAGE_COLUMNS
from shelfcast.model.runs import newest_run
from shelfcast.operators import export_lines
from shelfcast.operators.joins import join_lookup

_DERIVED_FEATURE_PATTERN = r"^(is_holiday\z|boh_mean_|boh_std_)"


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each column's value counts, inferred type and feature role across all files.

    A single non-numeric value makes a column a string, which excludes it as a numeric feature.
    """
    headers = export_lines.file_headers(lines)
    file_counts = (
        headers.select(F.explode(F.array_distinct("names")).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("files"))
    )
    value = F.col("value")
    value_type = (
        F.when(text.is_missing(value), "missing")
        .when(text.is_bigint(value), "bigint")
        .when(text.is_decimal(value), "double")
        .otherwise("string")
    )
    # Exploding a null yields no rows, which drops malformed records without parsing them twice.
    named_fields = F.when(
        export_lines.is_well_formed(), F.arrays_zip("names", "fields")
    )
    type_names = ("missing", "bigint", "double", "string")
    type_counts = (
        export_lines.split_records(lines, headers)
        .select(F.inline(named_fields).alias("column_name", "value"))
        .select("column_name", value_type.alias("kind"))
        .groupBy("column_name")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in type_names))
    )

    column_name = F.col("column_name")
    has_text = F.col("string") > 0
    inferred_type = (
        F.when(has_text, "string")
        .when((F.col("bigint") > 0) & (F.col("double") == 0), "bigint")
        .otherwise("double")
    )
    feature_role = (
        F.when(column_name.isin(*CATEGORICAL_COLUMNS), "categorical")
        .when(
            column_name.isin(*LEAKAGE_COLUMNS)
            | column_name.startswith("itemsku")
            | has_text,
            "excluded",
        )
        .otherwise("numeric")
    )
    return (
        file_counts.join(type_counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "files",
            (F.col("bigint") + F.col("double") + F.col("string")).alias("present"),
            "missing",
            F.col("string").alias("non_numeric"),
            inferred_type.alias("inferred_type"),
            feature_role.alias("feature_role"),
        )
    )


def check_model_columns(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns relative to the latest model's raw features.

    A file whose header is missing or has malformed quoting is treated as having no columns.
    """
    features = F.array_compact(F.concat("numeric_features", "categorical_features"))
    normalized_features = F.transform(features, lambda name: F.lower(F.trim(name)))
    raw_features = newest_run(runs).select(
        F.filter(
            normalized_features, lambda name: ~name.rlike(_DERIVED_FEATURE_PATTERN)
        )
    )
    required_columns = F.array_append(
        F.coalesce(raw_features.scalar(), F.array()), "daydate"
    )

    headers = export_lines.file_headers(lines)
    line_counts = (
        join_lookup(lines, headers.drop("names"), ["file_name"])
        .groupBy("file_name")
        .agg(F.count_if(export_lines.is_data_line()).alias("data_lines"))
    )
    header_columns = F.coalesce(text.csv_fields(F.lower("header")), F.array())
    missing_columns = F.sort_array(F.array_except("needed", "names"))
    return (
        line_counts.join(headers, "file_name", "left")
        .withColumns({"names": header_columns, "needed": required_columns})
        .select(
            "file_name",
            missing_columns.alias("missing_columns"),
            F.sort_array(F.array_except("names", "needed")).alias("extra_columns"),
            (F.size(missing_columns) == 0).alias("scorable"),
            "data_lines",
        )
    )
