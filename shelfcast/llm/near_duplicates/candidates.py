"""Generate candidate pairs without an all-pairs comparison within each LSH bucket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.near_duplicates.signatures import Similarity
from shelfcast.sources.sinks import Materializer

_NODES_PER_SALT = 500


def pivot_pairs(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Pair the ``pivot`` of each shared ``bucket`` with every other ``node`` in that bucket.

    The pivot is the member whose shared buckets have the largest total size. In a group of edited
    copies, this is the one closest to the original, so it links the most copies.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(node_buckets.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = store(
        node_buckets.join(shared_buckets, "bucket").select(
            "bucket", "node", total_bucket_size
        )
    )
    pivots = store(
        members.groupBy("bucket").agg(
            F.max(F.struct("company", "node")).node.alias("pivot")
        )
    )
    return (
        members.join(pivots, "bucket")
        .filter("node != pivot")
        .select("bucket", "node", "pivot")
    )


def find_unresolved_nodes(
    pairs: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return each ``node`` and its ``component`` from buckets that still span multiple components.

    ``pairs`` is the output of ``pivot_pairs``. A bucket is resolved once its non-pivot members are
    all in one component. The pivot is excluded because it was already compared with each of them.
    """
    members = store(
        pairs.join(components, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    unresolved_buckets = store(
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(unresolved_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def prefix_filter_pairs(
    nodes: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame:
    """Generate cross-component candidate pairs from the materialized ``nodes`` by prefix filtering.

    The filter has no false negatives (Xiao et al., 2008). With shingles sorted rarest first, the
    overlap of two sets is bounded by how many remain in each from their first shared shingle on.
    Common boilerplate sorts last, so it generates no pairs. For each shingle, members of the
    largest component containing it are never joined with each other. Frequent shingles are salted
    to reduce skew.
    """
    component_sizes = store(
        nodes.groupBy("component").agg(F.count("*").alias("members"))
    )
    node_sets = store(
        nodes.join(component_sizes, "component").join(shingle_sets, "node")
    )
    postings = node_sets.withColumn("size", F.size("shingles").cast("long")).select(
        "node", "component", "members", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = store(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("size").alias("smallest"),
            F.max(F.struct("members", "component")).component.alias("leader"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    # Shingles unique to one component rank as rarest, so only shared ones count toward the suffix.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    min_overlap_ratio = similarity.overlap_share
    max_partner_size = F.expr(
        f"following * {min_overlap_ratio.denominator} div {min_overlap_ratio.numerator} - size"
    )
    prefixes = store(
        postings.join(shared_shingles, "shingle")
        .withColumn("following", F.row_number().over(frequency_window).cast("long"))
        .withColumn("largest_partner", max_partner_size)
        .filter("largest_partner >= smallest")
        .withColumn("salts", F.ceil(F.col("holders") / _NODES_PER_SALT))
        .drop("members", "holders", "smallest", "mixed", "following")
    )
    salted_prefixes = prefixes.withColumn("salt", F.pmod(F.xxhash64("node"), "salts"))
    replicated_prefixes = prefixes.filter("component != leader").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return (
        replicated_prefixes.alias("a")
        .join(salted_prefixes.alias("b"), ["shingle", "salt"])
        .filter("b.component = b.leader OR a.component < b.component")
        .filter("a.size <= b.largest_partner AND b.size <= a.largest_partner")
        .select("a.node", F.col("b.node").alias("partner"))
        .distinct()
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold.

    The second node of a pair may be a hot key. Its set is joined last to avoid shuffling it once
    per pair.
    """
    min_overlap_ratio = similarity.overlap_share
    overlap = F.size(F.array_intersect("own", "other")).cast("long")
    combined_size = F.size("own").cast("long") + F.size("other")
    return (
        pairs.toDF("node", "partner")
        .join(shingle_sets.toDF("node", "own"), "node")
        .join(shingle_sets.toDF("partner", "other"), "partner")
        .filter(
            overlap * min_overlap_ratio.denominator
            >= combined_size * min_overlap_ratio.numerator
        )
        .select("node", "partner")
    )
