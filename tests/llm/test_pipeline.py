"""Test that each pipeline stage takes effect and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelsync.llm.queries import read_table
from reelsync.sources.scratch import materialize
from tests.llm.corpora import generate_text, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("model_path")

# "quorch" is a synthetic stand-in for a toxic term.
TOXIC_DOCS = {
    n: f"{generate_text(n, n % 30)} quorch {generate_text(-n, 20)}"
    for n in range(200, 240)
}
CLEAN_TEXTS = {n: generate_text(n, 40) for n in range(200)}
ITEM = generate_text(900, 20)
FOOTER = "all rights\nreserved"
EDGE_CASE_TEXTS = {
    300: f"{generate_text(300, 30)}\n{FOOTER}",
    301: f"{generate_text(301, 30)}\n{FOOTER}",
    302: f"\n{FOOTER}\n",
    303: CLEAN_TEXTS[7].replace("a", "A").replace(" ", "  "),
    304: f"{generate_text(304, 30)} {ITEM}",
    305: None,
    306: "",
    307: f"{generate_text(307, 60)} Quorch!",
    308: " ".join([CLEAN_TEXTS[1], CLEAN_TEXTS[2]] * 3000),
}
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
)


def _create_data_dir(data_dir, texts):
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")} for n, text in texts
    ]
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "labels": pa.table(
            {"doc_id": [*CLEAN_TEXTS, *TOXIC_DOCS], "toxic": [0] * 200 + [1] * 40}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = CLEAN_TEXTS | TOXIC_DOCS | EDGE_CASE_TEXTS | {None: generate_text(400, 30)}
    data_dir = _create_data_dir(tmp_path, [*texts.items(), (0, CLEAN_TEXTS[0])])
    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    dropped_ids = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text or "") and row.row == "extra" for row in rows
        )
        dropped_ids.append(
            texts.keys() - {row.doc_id for row in rows} - set().union(*dropped_ids)
        )
    assert dropped_ids == [{*TOXIC_DOCS, 307}, {302}, {303, 306}, {304}]
    assert {row[:2] for row in rows if row.text != texts[row.doc_id]} == {
        (301, generate_text(301, 30))
    }

    encoded = corpus_pipeline.tokenize(spark, docs_df, data_dir).collect()
    assert len(encoded) == len(rows) == len(texts) + 1 - sum(map(len, dropped_ids))
    assert all(row.lossless and row.ids[row.n_tokens - 1 :] == [2] for row in encoded)


def test_contamination_is_detected_after_line_deduplication(spark, tmp_path):
    *prefix, suffix = ITEM.split(" ", 14)
    texts = [
        (1, suffix),
        (2, f"{generate_text(2, 30)} {' '.join(prefix)}\n{suffix}"),
        (3, f"own words\n{suffix}"),
    ]
    data_dir = _create_data_dir(tmp_path, texts)
    docs_df = read_table(spark, data_dir, "documents")
    deduped_df = materialize(
        corpus_pipeline.delete_repeated_lines(spark, docs_df, data_dir)
    )
    assert [ITEM in row.text for row in deduped_df.collect()] == [False] * 3
    clean_df = corpus_pipeline.decontaminate(spark, deduped_df, data_dir)
    assert dict(clean_df.select("doc_id", "text").collect()) == {
        1: suffix,
        3: "own words",
    }


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([(2, "a"), (1, "A"), (3, ITEM)], [1])]
)
def test_pipeline_handles_small_and_empty_inputs(spark, tmp_path, texts, kept):
    result_df = corpus_pipeline.run(spark, _create_data_dir(tmp_path, texts))
    assert result_df.columns == ["doc_id", "n_chars", "ids", "n_tokens", "lossless"]
    assert [row.doc_id for row in result_df.collect()] == kept
