import pytest


@pytest.fixture
def documents(spark):
    """Makes documents from (doc_id, text, source) rows, with columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], "doc_id long, text string, source string, n int, row string")

    return make
