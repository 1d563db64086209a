"""Small document tables for the text operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows, extra=False):
        rows = [(r + ("src0",))[:3] for r in rows]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return df.selectExpr("*", "'en' as lang", "cast(length(text) as bigint) as n_chars") if extra else df

    return build
