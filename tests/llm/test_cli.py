import pytest
from pyspark.errors import AnalysisException

from orderflow.llm.cli import build_parser, main
from tests.llm.corpus import make_documents, sorted_rows
from tests.llm.test_plans import PLANS


@pytest.mark.parametrize("plan", PLANS)
def test_every_plan_has_cli_command(plan):
    assert build_parser().parse_args([plan.__name__, "tables", "result"]).plan is plan


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    make_documents(
        spark, [(1, "Released under the MIT License"), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    output_path = str(tmp_path / "result")
    main(["license_scan", str(tmp_path), output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["license_scan", str(tmp_path), output_path])
    assert sorted_rows(
        spark.read.parquet(output_path).select("doc_id", "licenses")
    ) == [(1, ["MIT"]), (2, [])]
