import pytest
from pyspark.sql import SparkSession

from tests.llm.made_up import make_edge_case_documents, write_tables


@pytest.fixture(params=["sample", "awkward"])
def corpus(
    request, spark, spread_spark, sample_dir, tmp_path
) -> tuple[SparkSession, str]:
    """Provide the sample documents, or edge-case documents processed across many partitions."""
    if request.param == "sample":
        return spark, sample_dir
    return spread_spark, write_tables(tmp_path, documents=make_edge_case_documents())
