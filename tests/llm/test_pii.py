"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re

from shelfcast.llm import queries
from shelfcast.llm.pii import find_personal_data, redact_personal_data
from tests.llm import corpus

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detected_ids(result):
    rows = result.collect()
    return {
        row.text[s.start : s.end] for row in rows for s in row.spans if s.kind == "id"
    }


def test_seed_spans_match_reference_rules_on_random_text(spark, many_tasks):
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "0255.",
        "256",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "é😀",
        *"a1@.-+ _\n%",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    seen_kinds = set()
    for row in find_personal_data(corpus.make_documents(spark, texts)).collect():
        seed_spans = [tuple(span)[:3] for span in row.spans if span.kind != "id"]
        assert seed_spans == find_reference_seed_spans(row.text), row.text
        id_spans = [span for span in row.spans if span.kind == "id"]
        assert not any(
            start < span.end and span.start < end
            for span in id_spans
            for _, start, end in seed_spans
        )
        seen_kinds.update(kind for kind, _, _ in seed_spans)
    assert seen_kinds == set(REFERENCE_RULES)


def test_bootstrapping_discovers_new_identifiers_iteratively(spark, many_tasks):
    texts = [f"Reach me at user{n}@example.org" for n in range(90)]
    texts += [f"reach me at @handle_{n}" for n in range(9)] + ["Reach me at once"]
    texts += [f"Profile: @handle_{n}" for n in range(9)] + ["profile: member-0042"]
    texts += ["Thanks, member-0042!", "Shipped on user1@example.org"]
    texts += [f"Shipped on 2024-11-{day}" for day in range(10, 30)]
    docs = corpus.make_documents(spark, texts)
    handles = {f"@handle_{n}" for n in range(9)}
    assert get_detected_ids(find_personal_data(docs, 0.7, max_iterations=1)) == handles
    result = find_personal_data(docs, 0.7)
    assert get_detected_ids(result) == handles | {"member-0042"}
    assert result.filter("text LIKE 'Thanks%'").first().spans[0].start == 8


def test_redacts_identifiers_multiple_hops_from_seed(spark):
    values_by_hop = [[f"user{n}@example.org" for n in range(4**6)]]
    values_by_hop += [
        [f"member-{hop}-{n}" for n in range(4 ** (5 - hop))] for hop in range(6)
    ]
    prefixes = ["reach", "profile", "badge", "locker", "ticket", "desk"]
    texts = [
        f"{prefix} {value}"
        for n, prefix in enumerate(prefixes)
        for value in values_by_hop[n] + values_by_hop[n + 1]
    ]
    rows = redact_personal_data(corpus.make_documents(spark, texts), 0.1).collect()
    assert {row.text for row in rows} == {
        "reach [EMAIL]",
        *(f"{prefix} [ID]" for prefix in prefixes),
    }


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    texts = [f"Reach me at user{n}@example.org" for n in range(90)]
    texts += [
        f"{prefix} @handle_{n}"
        for prefix in ("reach me at", "Profile:")
        for n in range(9)
    ]
    # The profile pattern's confidence rises from 0.736 to 0.803 as the handles' rises from 0.9 to 0.981.
    docs = corpus.make_documents(spark, [*texts, "profile: member-0042"])
    assert "member-0042" in get_detected_ids(find_personal_data(docs))


def test_duplicates_of_one_seed_do_not_promote_pattern(spark):
    texts = ["write to a@example.org"] * 50 + ["write to 2024-11-30"]
    assert (
        get_detected_ids(find_personal_data(corpus.make_documents(spark, texts)))
        == set()
    )


def test_labelled_credentials_seed_detection_of_unlabelled_credentials(
    spark, many_tasks
):
    keys = [f"fake{n:02}key" for n in range(20)]
    texts = [f'API_KEY = "{key}"' for key in keys] + [
        f"signed in with {key}" for key in keys
    ]
    texts += [
        "signed in with other99key",
        "a token 2024-11-30",
        "mytoken: 1234567",
        "token: none",
    ]
    result = find_personal_data(corpus.make_documents(spark, texts))
    assert get_detected_ids(result) == {*keys, "other99key"}


def test_credential_containing_card_number_is_fully_redacted(spark):
    docs = corpus.make_documents(spark, ["{'secret': 'ab4111111111111111cd'}"])
    assert redact_personal_data(docs).first().text == "{'secret': '[ID]'}"


def test_known_identifiers_seed_detection_of_similar_identifiers(spark):
    docs = corpus.make_documents(spark, [f"patient number P-{n:04}" for n in range(10)])
    values = [(f"P-{n:04}",) for n in range(9)] * 2 + [(None,), ("absent-01",)]
    known_ids = spark.createDataFrame(values, "value string")
    assert get_detected_ids(find_personal_data(docs)) == set()
    assert get_detected_ids(find_personal_data(docs, known=known_ids)) == {
        f"P-{n:04}" for n in range(10)
    }


def test_common_value_is_flagged_only_in_pii_context(spark):
    pii_texts = ["Reach me at 2024-11-30", "password: 2024-11-30"]
    clean_texts = [f"{word} on 2024-11-30" for word in ("Shipped", "Sold", "Counted")]
    texts = (
        [f"Reach me at user{n}@example.org" for n in range(30)]
        + pii_texts * 5
        + clean_texts
    )
    result = find_personal_data(corpus.make_documents(spark, texts))
    flagged_with_date = result.filter("text LIKE '%2024%' AND size(spans) > 0")
    assert {row.text for row in flagged_with_date.collect()} == set(pii_texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"\ufeff😀 a@b.org\ufeff, {CARD_NUMBER}.": "\ufeff😀 [EMAIL]\ufeff, [CARD].",
        "x@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
        "call +1 555 010 0199@b.org 100%s": "call [PHONE] 100%s",
        "4111 1111 1111 1112": "4111 1111 1111 1112",
    } | {text: text for text in corpus.EDGE_CASE_TEXTS}
    docs = corpus.add_conflicting_columns(
        corpus.make_documents(spark, list(cases)), "n_chars", "_cuts"
    )
    result = redact_personal_data(docs)
    rows = result.orderBy("doc_id").collect()
    assert [row.text for row in rows] == list(cases.values())
    assert rows[0].n_chars == len(rows[0].text) and result.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(result)


def test_redaction_handles_long_runs_and_many_spans(spark):
    long_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    docs = corpus.make_documents(spark, [*long_texts, "é 10.0.0.1 " * 30_000])
    rows = redact_personal_data(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        *long_texts[:3],
        "[EMAIL]",
        "é [IP] " * 30_000,
    ]


def test_detection_handles_duplicates_null_ids_and_empty_input(spark):
    docs = corpus.make_documents_with_ids(
        spark, [(1, "x a@b.c y a@b.c")] * 2 + [(None, "x a@b.c y a@b.c")]
    )
    result = find_personal_data(corpus.add_conflicting_columns(docs, "spans"))
    assert [[span.start for span in row.spans] for row in result.collect()] == [
        [2, 10]
    ] * 3
    corpus.assert_conflicting_columns_preserved(result)
    assert find_personal_data(corpus.make_documents(spark, [])).count() == 0


def test_query_seed_counts_and_hashes_match_reference(spark, medium_dir):
    result = queries.personal_data(spark, medium_dir)
    corpus.assert_no_python_udfs(result)
    rows = corpus.collect_by_doc_id(result)
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        row, seed_spans = rows[doc.doc_id], find_reference_seed_spans(doc.text)
        formatted_spans = [":".join(map(str, span)) for span in seed_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in seed_spans)
