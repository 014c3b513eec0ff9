import pytest

from tests.llm.corpus import to_arrow_table, write_corpus


@pytest.fixture
def make_corpus(spark, tmp_path_factory):
    """Return a factory that writes rows as corpus tables in a new directory."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, with a document schema by default."""
    return lambda rows, schema_ddl="doc_id long, text string": spark.createDataFrame(
        to_arrow_table(rows, schema_ddl)
    ).coalesce(2)


@pytest.fixture
def small_batches(configure):
    """Reduce the Arrow batch size so that groups of rows span batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
