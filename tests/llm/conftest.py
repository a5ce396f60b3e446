import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lakemetrics.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_internal_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, column name collisions."""
    return materialize(
        with_internal_columns(
            make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
        ).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
