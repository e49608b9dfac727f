"""Small tables of documents for the tests of this folder."""

import pytest


@pytest.fixture()
def docs(spark):
    """Builds a table of documents with a column beside the usual ones; all texts are made up."""

    def build(rows, extra="removed_lines"):
        return spark.createDataFrame([(i, text, "x") for i, text in rows], f"doc_id long, text string, {extra} string").repartition(3)

    return build
