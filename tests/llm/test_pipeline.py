"""Integration tests that run the corpus pipeline stages in sequence."""

from collections import Counter

import corpus_pipeline
from tastegrid.plans.scratch import materialize
from tests.llm import corpus

COOKIE_BANNER = "Accept all cookies to go on."


def test_each_stage_produces_expected_output(spark):
    clean_texts = {doc_id: corpus.generate_text(doc_id) for doc_id in range(100, 130)}
    rows = [
        corpus.make_document_row(
            doc_id, f"{COOKIE_BANNER}\n{text}", source=f"s{doc_id % 3}"
        )
        for doc_id, text in clean_texts.items()
    ]
    # Add a duplicate and a deliberately corrupted text.
    rows += [
        corpus.make_document_row(200, clean_texts[100]),
        corpus.make_document_row(201, clean_texts[101].replace(" ", " | ")),
    ]
    docs = corpus.table(spark, rows + corpus.EDGE_CASE_ROWS)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, stripped, deduplicated, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert (
        filtered == stripped == Counter([*clean_texts, 200, 7, 8, 8, 8, None, -(2**63)])
    )
    assert {row.doc_id: row.text for row in results[1]}.items() >= clean_texts.items()
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "a.b" for row in results[3]
    )
    assert filtered - deduplicated == Counter([200, 8])
    assert set(mixed) <= set(deduplicated) and 2 in mixed.values()
    assert Counter(chunk.doc_id for chunk in results[4] if chunk.start == 0) == mixed


def test_deduplication_retains_near_duplicate_content_exactly_once(spark):
    body = corpus.generate_text(0, 300)
    texts = [f"{body}\n{corpus.generate_text(seed, 10)}" for seed in range(1, 9)]
    docs = corpus.table(spark, corpus.make_document_rows(texts * 2))
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs = materialize(stage(spark, docs, "unused"))
    assert [(row.doc_id, row.text) for row in docs.collect() if body in row.text] == [
        (100, texts[0])
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, corpus.write_corpus_tables(spark, [], tmp_path)
        ).collect()
        == []
    )


def test_pack_respects_session_arrow_batch_size(spark):
    docs = corpus.table(spark, corpus.EDGE_CASE_ROWS[:2])
    config_key = corpus_pipeline.ARROW_BATCH_SETTING
    spark.conf.set(config_key, "1m")
    corpus_pipeline.pack(spark, docs, "unused")
    assert spark.conf.get(config_key) == "1m"
    spark.conf.unset(config_key)
    corpus_pipeline.pack(spark, docs, "unused")
    assert int(spark.conf.get(config_key)) == corpus_pipeline.ARROW_BATCH_BYTES
