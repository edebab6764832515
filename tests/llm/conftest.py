import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows; all texts in these tests are made up."""

    def build(rows):
        full = [(*r, *("en", "a")[len(r) - 2 :]) if len(r) < 4 else r for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string").repartition(3)

    return build
