from callyield.llm import queries
from callyield.llm.command_line import REPORTS, run_from_command_line
from tests.llm.corpora import collect_row_counts


def test_writes_report_to_output_dir(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "articles")
    run_from_command_line(REPORTS, "", ["page_articles", sample_dir, output_dir])
    assert collect_row_counts(spark.read.parquet(output_dir)) == collect_row_counts(
        queries.page_articles(spark, sample_dir)
    )
