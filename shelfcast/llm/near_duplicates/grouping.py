"""Cluster near-duplicate documents by direct or transitive text similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.frames import KeyBloomFilter, document_key, unique_column_name
from shelfcast.llm.near_duplicates.candidates import (
    verify_candidate_pairs,
    pivot_pairs,
    prefix_filter_pairs,
    find_unresolved_nodes,
)
from shelfcast.llm.near_duplicates.components import connected_components
from shelfcast.llm.near_duplicates.signatures import (
    Similarity,
    shingle_set,
    compute_sketch,
)
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.sources.sinks import (
    Materializer,
    scratch_tables,
    write_intermediate_table,
)


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    Returns ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. The component id is
    the smallest document id in the connected component, and the document with that id is kept.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size forms a single shingle.

    Identical shingle sets are deduplicated first. The members of each LSH bucket are then compared
    with one pivot, and the few unresolved buckets fall back to an exact similarity join. Bucket
    sizes are not capped, and every edge is verified against the full shingle sets.

    Null texts and texts without words never match. Rows with a null id never match either; they
    are kept and have a null component id. Duplicate rows get the same result, and different texts
    with the same id are grouped independently.
    """
    with scratch_tables(docs.sparkSession, "near-duplicates") as materialize:
        return write_intermediate_table(
            _assign_duplicate_groups(docs, similarity, materialize), "duplicate-groups"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col, kept_col, rank_col = (
        unique_column_name(docs, base_name) for base_name in ("doc", "kept", "rank")
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as materialize:
        duplicates = write_intermediate_table(
            _assign_duplicate_groups(docs, similarity, materialize)
            .groupBy("doc", "kept")
            .count()
            .filter("count > 1 OR NOT kept")
            .select(F.col("doc").alias(key_col), F.col("kept").alias(kept_col)),
            "duplicates",
        )
    keyed_docs = docs.withColumn(key_col, document_key())
    bloom_filter = KeyBloomFilter(duplicates, key_col)
    retained = bloom_filter.passing(keyed_docs).join(
        duplicates.filter(~F.col(kept_col)), key_col, "left_anti"
    )
    deduplicated = top_n_per_group(
        retained, [key_col], [F.xxhash64(F.to_json(F.struct("*")))], 1, rank_col
    )
    return deduplicated.drop(key_col, rank_col).union(
        bloom_filter.failing(keyed_docs).drop(key_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    with_sketch = texts.select(
        "doc", compute_sketch(F.col("text"), similarity).alias("sketch")
    )
    sketches = materialize(with_sketch.select("doc", "sketch.*"))
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc.id").isNotNull()
    # Each node is a distinct shingle set. Node ids are ordered by the set's smallest document key.
    nodes = materialize(
        sketches.filter(is_matchable)
        .groupBy("set_hash")
        .agg(F.min("doc").alias("doc"), F.first("buckets").alias("buckets"))
        .orderBy("doc")
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = nodes.select(
        F.col("node").alias("component"), F.col("doc.id").alias("root")
    )
    node_roots = materialize(
        _find_components(nodes, texts, similarity, materialize).join(roots, "component")
    )
    set_roots = nodes.join(node_roots, "node", "left").select(
        "set_hash", F.coalesce("root", "doc.id").alias("root")
    )
    component_id = F.when(is_matchable, F.col("root")).otherwise(F.col("doc.id"))
    return sketches.join(set_roots, "set_hash", "left").select(
        "doc",
        F.col("doc.id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc.id")).alias("kept"),
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    bucket_pairs = materialize(pivot_pairs(nodes, materialize))
    candidate_pairs = materialize(bucket_pairs.select("node", "pivot").distinct())
    candidate_ids = candidate_pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_nodes = materialize(
        nodes.select("node", "doc").join(candidate_ids, "node")
    )
    shingle_sets = materialize(_build_shingle_sets(candidate_nodes, texts, similarity))
    initial_components = connected_components(
        materialize(verify_candidate_pairs(candidate_pairs, shingle_sets, similarity)),
        materialize,
    )

    unresolved_nodes = materialize(
        find_unresolved_nodes(bucket_pairs, initial_components, materialize)
    )
    if unresolved_nodes.isEmpty():
        return initial_components
    extra_edges = materialize(
        verify_candidate_pairs(
            prefix_filter_pairs(
                unresolved_nodes, shingle_sets, similarity, materialize
            ),
            shingle_sets,
            similarity,
        )
    )
    return connected_components(initial_components.union(extra_edges), materialize)


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build shingle sets for the given nodes only, since a full set is larger than its text."""
    return (
        KeyBloomFilter(nodes, "doc")
        .passing(texts)
        .distinct()
        .join(nodes, "doc")
        .select("node", shingle_set(F.col("text"), similarity).alias("shingles"))
    )
