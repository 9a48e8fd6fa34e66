from captionmill.llm.__main__ import main
from tests.llm.corpora import read_column_by_key


def test_writes_job_output_as_parquet(spark, sample_dir, tmp_path):
    main(["page_texts", "--data", sample_dir, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        read_column_by_key(sample_dir, "pages", "url")
    )
