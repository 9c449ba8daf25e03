import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (id, text) pairs, with extra columns whose names the operators use themselves."""

    def build(rows, text="text"):
        return spark.createDataFrame([(i, t, 0.5, "x") for i, t in rows], f"doc_id long, {text} string, score double, kept string")

    return build
