"""Tests that every corpus pipeline stage is applied and that clean documents are retained."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents as with_clashing_columns
from tests.support import make_arrow_table, row_multiset, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, score string, doc string"
LEAKED_TEXT = "which of these ten words is the answer to the question"


def corpus(data_dir, documents, labels=(), benchmark=()):
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA,
            [{"doc_id": doc_id, "text": text} for doc_id, text in documents],
        ),
        "labels": make_arrow_table("doc_id long, toxic int", labels),
        "benchmark": make_arrow_table("item_id long, text string", benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_text(doc_id, num_words=12):
    return " ".join(f"w{doc_id}x{position}" for position in range(num_words))


def test_pipeline_drops_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    # "grobnak" is an insult made up for this test.
    labeled_docs = [
        (doc_id, make_text(doc_id) + " grobnak" * (doc_id % 2)) for doc_id in range(100)
    ]
    long_text = make_text(200, 20_000)
    test_docs = [
        (101, f"grobnak {make_text(101)}"),
        (102, make_text(102)),
        (103, make_text(102).upper()),
        (104, long_text),
    ]
    test_docs += [
        (105, long_text + " end"),
        (106, f"{make_text(106)} {LEAKED_TEXT}"),
        (107, None),
        (108, ""),
        (None, make_text(109)),
    ]
    test_docs += [(110, make_text(110))] * 2
    data_dir = corpus(
        tmp_path,
        labeled_docs + test_docs,
        [(doc_id, doc_id % 2) for doc_id in range(100)],
        [(1, LEAKED_TEXT)],
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert rows(result, "doc_id") == row_multiset(
        *zip([*range(0, 100, 2), 103, 104, 108, None, 110])
    )
    assert all(
        len(row.ids) == row.n_tokens and bool(row.ids) == (row.doc_id != 108)
        for row in result.collect()
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    values = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, make_text(4)),
        (4, make_text(4)),
        *[(5, make_text(5))] * 2,
    ]
    values += [(6, f"{make_text(6, 30_000)} {LEAKED_TEXT}")] * 2
    docs_df = with_clashing_columns(spark, values)
    data_dir = corpus(tmp_path, [], [(None, 1), (4, None)], [(None, LEAKED_TEXT)])
    all_ids = [doc_id for doc_id, _ in values]
    expected_ids_per_stage = [
        all_ids,
        [2, 3, 4, 5, 6],
        [1, None, 5, 6],
        all_ids[:-2],
        all_ids,
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage, strict=True
    ):
        result = stage(spark, docs_df, data_dir)
        assert rows(result, "doc_id") == row_multiset(*zip(expected)), name
        assert stage is corpus_pipeline.tokenize or result.columns == docs_df.columns


def test_empty_corpus_preserves_schema(spark, tmp_path):
    data_dir = corpus(tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, data_dir)
        assert result.schema == docs_df.schema and not rows(result)
    assert not rows(corpus_pipeline.tokenize(spark, docs_df, data_dir))
