"""Tests for license name detection and the template containment join."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.licenses import TEMPLATES, scan_licenses
from tests.llm import corpus


def get_bigrams(words):
    return set(zip(words, words[1:], strict=False))


def brute_force_matches(text, templates, threshold):
    words, matches = corpus.plain_words(text), set()
    for label, template in templates:
        terms = corpus.plain_words(template)
        stride = next(2**power for power in range(20) if 2**power >= 1.25 * len(terms))
        for start in range(0, len(words), stride):
            block_bigrams = get_bigrams(words[start : start + 2 * stride + 1])
            containment = len(block_bigrams & get_bigrams(terms)) / len(
                get_bigrams(terms)
            )
            if containment >= threshold:
                matches.add((start, start + 2 * stride, label, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, many_tasks, threshold):
    rng = random.Random(1)
    templates = [
        (f"t{n}", " ".join(rng.choices("abcde", k=n))) for n in (2, 3, 5, 5, 9, 14)
    ]
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(90))) for _ in range(80)]
    rows = scan_licenses(
        corpus.make_documents(spark, texts), templates, [], threshold
    ).collect()
    for row in rows:
        expected = brute_force_matches(texts[row.doc_id], templates, threshold)
        assert [tuple(match) for match in row.matches] == expected
    assert sum(len(row.matches) for row in rows) > 50


def test_detects_edited_and_wrapped_notice_at_any_offset(spark):
    notice = next(text for _, text in TEMPLATES if text.startswith("Permission is"))
    edited = notice.replace("person", "party").upper().replace(" ", "\n * ")
    texts = [
        corpus.text_of(corpus.generate_words(n, n), [edited])
        for n in [*range(0, 130, 7), 300_000]
    ]
    texts.append(" ".join(sorted(notice.split())))
    rows = (
        scan_licenses(corpus.make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert all(row.labels == ["mit"] and 0.85 < row.score < 1 for row in rows[:-1])
    assert (rows[-1].labels, rows[-1].score) == ([], 0)


def test_distinguishes_related_licenses(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "Licensed under CC BY 4.0.": ["cc-by-4.0"],
        "GNU Lesser General Public License, version 3": ["gpl", "lgpl"],
        "GNU General Public License, version 2": ["gpl", "gpl-2.0"],
        "permit license": [],
    }
    rows = (
        scan_licenses(corpus.make_documents(spark, list(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(cases.values())


def test_handles_edge_case_rows(spark):
    two_mentions = "MIT-License and mit\nlicense"
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "an apache", "license"]),
        *[(20, two_mentions)] * 2,
        (None, two_mentions),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows), "labels", "found"
    ).coalesce(1)
    result = scan_licenses(docs).collect()
    mention_positions = [
        (row.doc_id, [m.position for m in row.mentions]) for row in result if row.labels
    ]
    assert len(result) == len(rows)
    assert sorted(mention_positions, key=repr) == [
        (20, [0, 3]),
        (20, [0, 3]),
        (None, [0, 3]),
    ]
    assert scan_licenses(corpus.make_documents(spark, [])).count() == 0
    assert scan_licenses(docs, templates=[]).filter("score > 0").count() == 0


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(corpus.make_documents(spark, []), [("mit", "MIT")])


def test_query_matches_reference_sql_and_adds_labels(spark, medium_dir):
    result = queries.license_findings(spark, medium_dir)
    corpus.assert_matches_reference_sql(result, medium_dir, "license_names")
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"cc-by-nc-4.0", "all-rights-reserved"} <= {row.labels for row in rows}
