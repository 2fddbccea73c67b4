import pytest
from pyspark.errors import AnalysisException

from sunwake.llm.cli import main
from sunwake.llm.queries import license_labels
from tests.support import assert_same_rows, list_files_recursively


def test_writes_result_and_refuses_to_overwrite_existing_output(
    spark, corpora, tmp_path
):
    output = tmp_path / "labels"
    arguments = ["license_labels", corpora["odd"], str(output)]
    main(arguments)
    assert_same_rows(
        spark.read.parquet(str(output)), license_labels(spark, corpora["odd"])
    )
    written_files = list_files_recursively(output)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    assert list_files_recursively(output) == written_files
