"""Run every plan against empty tables and rows with all-null or malformed values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderflow.llm import plans

PLANS = [
    plans.license_scan,
    plans.boilerplate_removal,
    plans.benchmark_contamination,
    plans.quality_scores,
    plans.sequence_packing,
    plans.archive_roundtrip,
    plans.substring_removal,
    plans.language_identification,
    plans.near_duplicates,
    plans.quality_verdicts,
]
TEXT_COLUMNS = {
    "documents": ["text", "lang", "source"],
    "pages": ["url", "html"],
    "benchmark": ["text"],
    "labels": [],
}
# Added to every table, so most are extra columns whose names collide with other input or output columns.
NUMBER_COLUMNS = [
    "doc_id",
    "page_id",
    "item_id",
    "n_chars",
    "quality",
    "held_out",
    "score",
    "length",
    "statistics",
]


@pytest.mark.parametrize("rows", [0, 2])
@pytest.mark.parametrize("plan", PLANS)
def test_plan_preserves_row_count_on_edge_case_input(spark, tmp_path, plan, rows):
    # Synthetic test data containing invalid UTF-8.
    texts = pa.array([None, b"caf\xe9 \xff\xfe " * 9]).view(pa.string())
    for name, text_columns in TEXT_COLUMNS.items():
        columns = dict.fromkeys(NUMBER_COLUMNS, pa.array([None, 1])) | dict.fromkeys(
            text_columns, texts
        )
        pq.write_table(pa.table(columns)[:rows], tmp_path / f"{name}.parquet")
    assert plan(spark, str(tmp_path)).toArrow().num_rows == rows
