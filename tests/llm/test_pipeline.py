import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
)

# Synthetic toxic term, benchmark question and boilerplate passage.
INSULT = "grumblewart"
QUESTION = random_text(900, 20)
PASSAGE = random_text(901, 60)
CLEAN_DOCS = {n: random_text(n, 60) for n in range(120)}
TOXIC_DOCS = {
    n: f"{random_text(n, 30)} {INSULT} {random_text(n + 500, 30)}"
    for n in range(200, 240)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[3],
    301: CLEAN_DOCS[4].upper().replace(" ", "\n"),
    310: f"{random_text(310, 200)}:{PASSAGE}",
    311: f"{random_text(311, 200)};{PASSAGE}",
    320: f"{random_text(320, 40)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": "made up",
                "n_chars": len(text),
            }
            for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
            if doc_id % 4
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_filters_expected_documents_and_interrupted_run_resumes(
    spark, corpus, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, corpus, str(tmp_path))
    (tmp_path / stages[2][0] / "0").mkdir(parents=True)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:2]] + stages[2:]
    )
    packed_df = corpus_pipeline.run(spark, corpus, str(tmp_path))

    expected = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    stage_changes = [
        (TOXIC_DOCS, {}),
        ([300, 301], {}),
        ([], {311: f"{random_text(311, 200)};"}),
        ([320], {}),
    ]
    for (name, _), (removed_ids, updated_docs) in zip(stages, stage_changes):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        } | updated_docs
        output_rows = spark.read.parquet(f"{tmp_path}/{name}/*").collect()
        assert sort_rows(output_rows) == sort_rows(
            (doc_id, text, "en", "made up", len(text))
            for doc_id, text in expected.items()
        )
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(expected)


def test_changed_input_invalidates_cached_output(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, input_dir: docs)]
    )
    input_dir = shutil.copytree(corpus, tmp_path / "tables")
    all_docs = pq.read_table(input_dir / "documents.parquet")
    for count in (len(all_docs), 3):
        pq.write_table(all_docs[:count], input_dir / "documents.parquet")
        assert (
            corpus_pipeline.run(spark, str(input_dir), str(tmp_path / "output")).count()
            == count
        )


def test_empty_tables_return_no_rows(spark, corpus, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{corpus}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, PASSAGE),
    (3, PASSAGE),
    (None, PASSAGE),
    (4, TOXIC_DOCS[200]),
    (4, QUESTION),
]


@pytest.mark.parametrize(
    ("stage", "gone"), [(0, [5]), (1, [1, 3, 4]), (2, [4]), (3, [6]), (4, [])]
)
def test_each_stage_retains_expected_edge_case_rows(spark, corpus, stage, gone):
    result = corpus_pipeline.STAGES[stage][1](
        spark, documents(spark, EDGE_CASE_ROWS), corpus
    )
    num_columns = 2 if "text" in result.columns else 1
    expected = [
        row[:num_columns]
        for index, row in enumerate(EDGE_CASE_ROWS)
        if index not in gone
    ]
    assert sort_rows(row[:num_columns] for row in result.collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_stages_handle_edge_cases_and_extra_columns(spark, corpus, name, stage, rows):
    docs = documents(spark, [(*row, None) for row in rows], clashing=True, extra="lang")
    docs = docs.selectExpr("*", "string(null) as source", "bigint(null) as n_chars")
    result = stage(spark, docs, corpus)
    output_rows = result.collect()
    assert bool(output_rows) == bool(rows) and {row.doc_id for row in output_rows} <= {
        doc_id for doc_id, _ in rows
    }
    if stage is not corpus_pipeline.pack_sequences:
        assert result.dtypes == docs.dtypes, name
        assert all(
            row[column] == "mine"
            for row in output_rows
            for column in CONFLICTING_COLUMNS
        )
