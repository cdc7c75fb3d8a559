from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderflow.llm.blocks import ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY
from orderflow.session import default_settings
from orderflow.sources.scratch import materialize
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns

FOOTER = generate_text(1000, 8)
QUESTION = generate_text(1001, 25)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


@pytest.fixture(autouse=True)
def own_batch_size(spark) -> Iterator[None]:
    """Reset the Arrow batch size set by the stages so it does not leak into other tests."""
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def collect_stage_results(spark, docs_df, data_dir: str) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert not results or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, with_clashing_columns(docs_df), data_dir))
        results.append(docs_df.collect())
    return results


def test_packs_only_clean_documents_with_boilerplate_removed(spark, data_dir):
    texts = {doc_id: f"{generate_text(doc_id, 1500)}\n{FOOTER}" for doc_id in range(12)}
    texts |= {
        20: "404",
        21: generate_text(3, 1500),
        22: generate_text(4, 1501),
        23: f"{generate_text(23, 50)} {QUESTION.title()}",
    }
    texts |= dict.fromkeys(range(30, 42), generate_text(30, 60))
    rows = [
        (doc_id, text, "en", f"site {doc_id}", len(text))
        for doc_id, text in texts.items()
    ]
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    clean_texts = {doc_id: generate_text(doc_id, 1500) for doc_id in range(1, 12)} | {
        0: texts[0],
        30: texts[30],
    }
    expected_df = corpus_pipeline.pack_sequences(
        spark, make_documents(spark, list(clean_texts.items())), data_dir
    )
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        expected_df.collect()
    )


def test_all_stages_handle_edge_case_documents(spark, odd_docs, data_dir):
    language_filtered, stripped, deduplicated, decontaminated, chunks = (
        collect_stage_results(spark, odd_docs, data_dir)
    )
    assert not {row.doc_id for row in language_filtered} & {1, 2, 3, 8} and len(
        stripped
    ) == len(language_filtered)
    assert sorted(row.doc_id for row in deduplicated) == [-7, 4, 6, 9, 10, 11, 2**62]
    assert [row.doc_id for row in deduplicated if QUESTION in row.text] == [11]
    assert (
        {chunk.doc_id for chunk in chunks}
        == {row.doc_id for row in decontaminated}
        == {-7, 4, 6, 9, 10, 2**62}
    )


@pytest.mark.parametrize(
    ("stage", "rows_out"), [(0, 3), (1, 3), (2, 1), (3, 3), (4, 3)]
)
def test_each_stage_handles_duplicate_null_rows(spark, data_dir, stage, rows_out):
    _, stage_fn = corpus_pipeline.PIPELINE_STAGES[stage]
    assert (
        len(stage_fn(spark, make_documents(spark, [(None,)] * 3), data_dir).collect())
        == rows_out
    )


def test_empty_input_returns_no_rows(spark, no_docs, data_dir):
    assert collect_stage_results(spark, no_docs, data_dir) == [[]] * 5


def test_uses_small_arrow_batches_unless_session_overrides_size(
    spark, no_docs, data_dir
):
    def measure_max_batch_bytes() -> int:
        corpus_pipeline.keep_known_languages(spark, no_docs, data_dir)
        texts_df = spark.range(1000, numPartitions=1).selectExpr(
            "rpad(id, 10000, 'x') AS text"
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
            "n long",
        )
        return max(size for (size,) in sizes_df.collect())

    with default_settings(spark, {ARROW_BATCH_BYTES_KEY: "8m"}):
        assert measure_max_batch_bytes() == pytest.approx(8 << 20, rel=0.01)
    assert measure_max_batch_bytes() == pytest.approx(ARROW_BATCH_BYTES, rel=0.01)
