"""The made-up texts as tables."""

import pytest
from made_up import SCHEMA, texts


@pytest.fixture(scope="session")
def documents(spark):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "é"][i % 4], 0, "x", "y", 1, "z", "w") for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
