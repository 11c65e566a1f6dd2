"""Test PII seed matches against Python regexes, and context-based discovery of further matches.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

from tastegrid.llm import jobs
from tastegrid.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm import corpus
from tests.support import assert_same_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_pii_columns(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_seeds_are_validated_leftmost_regex_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "256",
        "😀",
        "é",
        "x",
    ]
    fragments += [*" .-+@_0\n", " ", " ", "00000000000001"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += ["a@b.c_d@e.f", "10.0.0.1 " * 5000, "a@" + "b." * 20_000, "1 " * 20_000]
    rows = (
        corpus.EDGE_CASE_ROWS[:-1]
        + corpus.make_document_rows(texts, 1000)
        + corpus.read_test_data_rows()
    )
    actual = jobs.personal_data_spans(
        spark, corpus.write_corpus_tables(spark, rows, tmp_path)
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(row[0], *expected_pii_columns(row[1])) for row in rows],
    )
    assert all(
        row.spans.count(":") == 2 * (sum(row[1:5]) + row.n_learned) for row in actual
    )


def test_bootstrapping_learns_new_formats_and_contexts_from_seeds(spark):
    local_numbers = [f"555 01{i:02}" for i in range(12)]
    texts = [f"Please call +1 555 010 02{i:02} today" for i in range(40)]
    texts += [f"Please call {number} today" for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "0555-77.88"]]
    texts += [f"The order A{i:06} is here" for i in range(20)] + [
        "An order a@example.org"
    ] * 30
    rows = corpus.make_document_rows(texts) + corpus.EDGE_CASE_ROWS
    actual = find_personal_data(corpus.table(spark, rows + rows[40:41])).collect()
    assert len(actual) == len(rows) + 1
    learned = [
        (span.kind, texts[row.doc_id - 100][span.start : span.end])
        for row in actual
        for span in row.spans
        if span.learned
    ]
    call_numbers = [*local_numbers, local_numbers[0]]
    fax_numbers = [*local_numbers, "0555-77.88"]
    assert_same_rows(
        learned, [("phone", number) for number in call_numbers + fax_numbers]
    )


def test_bootstrapping_follows_entire_context_chain(spark):
    # Confidence decays with each step. The decay is smallest when known numbers far outnumber new ones.
    groups = [[f"+1 555 010 {i:04}" for i in range(1000)]]
    groups += [
        [f"55{n} {i:04}" for i in range(size)]
        for n, size in enumerate([250, 80, 30, 1])
    ]
    texts = [
        f"{label} {number}"
        for step, label in enumerate(["Call", "Fax", "Mobile", "Pager"])
        for number in groups[step] + groups[step + 1]
    ]
    actual = find_personal_data(
        corpus.table(spark, corpus.make_document_rows(texts))
    ).collect()
    assert [[span.kind for span in row.spans] for row in actual] == [["phone"]] * len(
        texts
    )


def test_redaction_replaces_only_pii_spans(spark):
    redacted_by_text = {
        "😀 a@b.org, or\n10.0.0.1": "😀 <email>, or\n<ip>",
        "+1 555 010 0199 é": "<phone> é",
        "to x.10.0.0.1.10.0.0.2@b.org!": "to <email>!",
    }
    docs = corpus.table(
        spark, corpus.make_document_rows(redacted_by_text) * 2 + corpus.EDGE_CASE_ROWS
    )
    result = redact_personal_data(docs)
    assert result.columns == docs.columns
    expected = (
        corpus.make_document_rows(redacted_by_text.values()) * 2 + corpus.EDGE_CASE_ROWS
    )
    assert_same_rows(result.select("doc_id", "text"), [row[:2] for row in expected])
