import pytest

#: Texts and ids that every operator has to take, with columns named like its own results.
ODD = "doc_id long, text string, score double, item_id long, keys string, component_id long, lang string, source string"


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null and empty texts, a missing and a repeated id, and a very long text."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (5, "other text"), (6, "word " * 60_000)]
    return spark.createDataFrame([(i, t, 1.0, 2, "x", 3, None, None) for i, t in rows], ODD)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], ODD)
