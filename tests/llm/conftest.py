import pytest

# Odd documents, made up for the tests: null, empty and blank texts, copies, ties, accents and one long text.
TEXTS = [
    None, "", "  \n\t", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen",
    "zero one two three four five six seven eight nine ten eleven twelve thirteen  FOURTEEN",
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "Été à la plage !", "a",
    "one\ttwo three four five six seven eight nine ten eleven twelve thirteen fourteen", "x " * 3000,
]


@pytest.fixture()
def odd_docs(spark):
    """The odd documents with extra columns whose names clash with what operators use inside."""
    rows = [(i, t, None, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int, fp string").repartition(3)
