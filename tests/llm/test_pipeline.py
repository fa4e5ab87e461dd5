"""End-to-end tests for the five-stage corpus pipeline. The test credential is fake."""

import pytest

import corpus_pipeline
from feedwright.llm.queries import read_table
from feedwright.workspace import stage
from tests.llm.corpus import apply_random_edits, prose

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, doc int, toxicity int, overlap int"
)


@pytest.fixture
def corpus_of(frame, tmp_path):
    def write_corpus(documents, labels, benchmark_items):
        rows = [(doc_id, text, len(text or ""), 1, 2, 3) for doc_id, text in documents]
        frame(DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
        frame("doc_id bigint, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame("item_id bigint, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_affects_only_its_target_documents(spark, corpus_of, dice):
    benchmark_text = prose(dice, 30)
    texts = {n: prose(dice, 120) + " grobnak" * (n < 30) for n in range(200)}
    texts |= {
        200: texts[50],
        201: apply_random_edits(dice, texts[51], 1),
        202: f"{prose(dice, 50)} {benchmark_text}",
    }
    texts |= {
        203: f"{prose(dice, 900)} {benchmark_text}",
        204: "my password=hunter2222",
        205: None,
        206: "",
    }
    folder = corpus_of(
        texts.items(), [(n, int(n < 30)) for n in range(200)], [(1, benchmark_text)]
    )

    docs, affected_ids = read_table(spark, folder, "documents"), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(transform(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
        affected_ids.append(
            {row.doc_id for row in input_docs.exceptAll(docs).collect()} - {205}
        )
    assert affected_ids == [set(range(30)), {200, 201}, {202}, {204}]
    assert docs.filter("doc_id = 204").first()[1:] == (
        "my password=[REDACTED]",
        22,
        1,
        2,
        3,
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in chunks.collect()} == {
        *range(30, 200),
        *range(203, 207),
    }


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([], [], [])).collect() == []
