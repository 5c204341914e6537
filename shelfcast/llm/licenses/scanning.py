"""Detect the licenses that each document mentions or quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.frames import document_key
from shelfcast.llm.licenses.containment import find_template_matches
from shelfcast.llm.licenses.templates import NAMES, TEMPLATES
from shelfcast.llm.licenses.tokens import find_occurrences, token_set, word_hashes
from shelfcast.sources.sinks import scratch_tables, write_intermediate_table

MAX_TEMPLATE_TOKENS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Sequence[tuple[str, str]] = NAMES,
    threshold: float = 0.85,
) -> DataFrame:
    """Scan each document's full text for licenses, returning one row per input row.

    Templates and names are ``(label, text)`` pairs. Matching ignores case and ASCII punctuation.
    The result has ``doc``, ``doc_id`` and ``n_words``, plus:

    - ``mentions``: the ``position`` and ``label`` of each license name found.
    - ``matches``: every block containing at least ``threshold`` of a template's word bigrams.
    - ``labels``: the sorted distinct labels from both mentions and matches.
    - ``score``: the highest containment among the matches, or 0 if there are none.

    Null and empty texts have no words and no findings. Duplicate rows get the same result, IDs may
    be null, and templates that match equally well are all listed.
    """
    token_sets = [token_set(text) for _, text in templates]
    if not all(token_sets) or not all(len(word_hashes(text)) for _, text in names):
        raise ValueError("A template needs at least two words, and a name at least one")
    if sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS or not 0 < threshold <= 1:
        raise ValueError(
            "The templates are too long to broadcast, or the threshold is no share"
        )

    occurrences = find_occurrences(
        F.col("text"), [text for _, text in names], set().union(*token_sets)
    )
    name_labels = F.lit([label for label, _ in names]).cast("array<string>")
    mentions = F.transform(
        "names",
        lambda mention: F.struct(
            mention["position"].alias("position"),
            name_labels[mention["name"].cast("int")].alias("label"),
        ),
    )
    with scratch_tables(docs.sparkSession, "license-tokens") as store:
        tokenized_docs = store(
            docs.select(document_key(), occurrences.alias("found")).select(
                "doc", "found.*"
            )
        )
        match = F.struct("start", "end", "label", "containment")
        matches = (
            find_template_matches(tokenized_docs, templates, threshold)
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set(match)).alias("matches"))
        )
        scan_results = (
            tokenized_docs.join(matches, "doc", "left")
            .select(
                "doc",
                F.col("doc.id").alias("doc_id"),
                "n_words",
                mentions.alias("mentions"),
                F.coalesce("matches", F.array()).alias("matches"),
            )
            .withColumn(
                "labels", F.sort_array(F.array_union("mentions.label", "matches.label"))
            )
            .withColumn(
                "score", F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
            )
        )
        return write_intermediate_table(scan_results, "licenses")
