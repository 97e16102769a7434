from adtally.llm import queries
from adtally.llm.__main__ import main
from tests.support import assert_rows_equal, get_data_dir


def test_runs_query_by_name_and_writes_output(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    output_dir = str(tmp_path / "texts")
    main(["page_texts", "--data", data_dir, "--output", output_dir])
    assert_rows_equal(
        spark.read.parquet(output_dir), queries.page_texts(spark, data_dir)
    )
