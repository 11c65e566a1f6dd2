"""Tests for boilerplate line detection and removal."""

from collections import defaultdict

from tastegrid.llm import jobs, line_templates
from tastegrid.llm.documents import with_document_key
from tastegrid.plans.scratch import Scratch
from tests.llm import corpus
from tests.support import assert_same_rows


def make_page(page_num):
    """Return the text of a synthetic page without and with boilerplate."""
    content = [
        *corpus.generate_text(1000 + page_num).split("\n"),
        "",
        f"{page_num} {page_num * 7}",
    ]
    content += ["Four pages only."] * (page_num < 4) * 3
    rare_lines = ["Only four pages have this line."] * (page_num < 4) * 3
    author = corpus.generate_text(2000 + page_num, 1)
    topic = ("art", "sport", "law")[page_num % 3]
    header = f"Page {page_num} of 30"
    footer = f"This was  posted by {author} under {topic} for all readers"
    raw_lines = [
        header,
        *content[:2],
        "Share!",
        *content[2:],
        *rare_lines,
        footer,
        "Share!",
    ]
    return "\n".join(content), "\n".join(raw_lines)


PAGES = [make_page(page_num) for page_num in range(30)]


def test_strip_boilerplate_removes_only_template_lines(spark):
    unchanged_rows = corpus.EDGE_CASE_ROWS + corpus.make_document_rows(
        [corpus.generate_text(5)] * 20, 500
    )
    pages = [*PAGES, ("", "Share!")]
    docs = corpus.table(
        spark, corpus.make_document_rows(raw for _, raw in pages) * 2 + unchanged_rows
    )
    stripped = line_templates.strip_boilerplate(docs)
    assert stripped.columns == docs.columns
    expected = (
        corpus.make_document_rows(clean for clean, _ in pages) * 2 + unchanged_rows
    )
    assert_same_rows(stripped.select("doc_id", "text"), [row[:2] for row in expected])


def test_variable_fields_become_wildcards_when_hot_leaves_are_split(
    spark, many_hot_keys
):
    docs = corpus.table(spark, corpus.make_document_rows(raw for _, raw in PAGES))
    expected = [
        "Page <*> of <*>",
        "Share!",
        "This was posted by <*> under <*> for all readers",
    ]
    expected = [(text, 30) for text in expected] + [
        ("Only four pages have this line.", 4)
    ]
    assert_same_rows(line_templates.find_recurring_templates(docs), expected)


def test_long_shared_lines_are_removed_from_unrelated_texts_but_not_near_duplicates(
    spark,
):
    licence = "Licensed under CC BY-NC 4.0."
    body = corpus.generate_text(70, 300).split("\n")
    edited = [body[0], *(f"{line} Edited." for line in body[1:])]
    clean_texts = [
        corpus.generate_text(71),
        "\n".join(body),
        "\n".join(edited),
        "\n".join(body[:2]),
    ]
    raw_texts = [f"{text}\n{licence}" for text in clean_texts[:2]] + clean_texts[2:]
    stripped = line_templates.strip_boilerplate(
        corpus.table(spark, corpus.make_document_rows(raw_texts))
    )
    assert_same_rows(
        stripped.select("doc_id", "text"),
        [row[:2] for row in corpus.make_document_rows(clean_texts)],
    )


def test_short_line_gets_wildcard_when_constant_tokens_are_frequent(spark):
    names = [corpus.generate_text(3000 + i, 1) for i in range(9)]
    texts = [f"Thanks for reading, {name}" for name in names]
    texts += [f"We went to {name}" for name in names[:5]]
    templates = line_templates.find_recurring_templates(
        corpus.table(spark, corpus.make_document_rows(texts))
    )
    assert_same_rows(templates, [("Thanks for reading, <*>", 9)])


def test_spare_originals_preserves_shared_lines_in_first_near_duplicate(
    spark, many_hot_keys
):
    body = corpus.generate_text(50, 300)
    endings = [corpus.generate_text(60 + i, 10) for i in range(8)]
    near_duplicates = [f"Share!\n{body}\n{ending}" for ending in endings]
    # The first page's boilerplate must not count as body text, however often the page is duplicated.
    pages = corpus.make_document_rows(raw for _, raw in PAGES) * 10
    rows = [
        *pages,
        *corpus.make_document_rows(near_duplicates, 500),
        corpus.make_document_row(600, near_duplicates[0]),
    ]
    docs = corpus.table(
        spark,
        [
            *rows,
            corpus.make_document_row(None, near_duplicates[1]),
            *corpus.EDGE_CASE_ROWS,
        ],
    )
    settings = line_templates.TemplateSettings(spare_originals=True)

    original = f"{body}\n{endings[0]}"
    expected = (
        corpus.make_document_rows(clean for clean, _ in PAGES) * 10
        + corpus.EDGE_CASE_ROWS
    )
    expected += [
        *corpus.make_document_rows([original, *endings[1:]], 500),
        (600, original),
    ]
    assert_same_rows(
        line_templates.strip_boilerplate(docs, settings).select("doc_id", "text"),
        [row[:2] for row in expected] + [(None, endings[1])],
    )


def test_removes_lines_shared_by_five_texts_and_preserves_most_others(spark):
    texts_by_line = defaultdict(set)
    for _, text, *_ in corpus.read_test_data_rows(scale="sf0.01"):
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    cleaned = jobs.texts_without_boilerplate(
        spark, corpus.get_test_data_dir("sf0.01")
    ).collect()
    remaining_lines = {line for row in cleaned for line in row.text.split("\n")}
    rare_lines = {line for line, texts in texts_by_line.items() if len(texts) < 5} | {
        ""
    }
    assert remaining_lines <= rare_lines and len(remaining_lines) > 0.99 * len(
        rare_lines
    )
    assert all(
        r.text.count("\n") == max(r.n_lines - r.n_dropped_lines - 1, 0) for r in cleaned
    )


def test_shingles_are_computed_after_last_shuffle(spark, no_broadcast, capsys):
    body = corpus.generate_text(80, 300)
    texts = [body, corpus.generate_text(81), f"{body} {corpus.generate_text(82, 10)}"]
    keyed_docs = with_document_key(
        corpus.table(spark, corpus.make_document_rows(texts))
    )
    hashes = dict(keyed_docs.select("text", "key.text_hash").collect())
    similar_hash, unrelated_hash, longer_hash = (hashes[text] for text in texts)
    pairs = spark.createDataFrame(
        [(similar_hash, longer_hash), (unrelated_hash, longer_hash)],
        "shorter long, longer long",
    )
    with Scratch(spark) as scratch:
        overlapping = line_templates._filter_overlapping_pairs(
            pairs, keyed_docs, scratch
        ).select("shorter", "longer")
        overlapping.explain()
        assert_same_rows(overlapping, [(similar_hash, longer_hash)])
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and not any("shingle" in line for line in shuffles)
