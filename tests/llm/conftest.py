import pytest

#: Columns that clash with names the jobs use themselves, and a row of odd values; all texts are made up.
EXTRA = "id long, row string, words string, fp long"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents with extra columns of clashing names from (doc_id, text) pairs."""

    def build(*rows):
        return spark.createDataFrame([(i, t, None, "x", None, 1) for i, t in rows], f"doc_id long, text string, {EXTRA}")

    return build
