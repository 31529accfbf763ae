import pytest

LONG = "word " * 30_000 + "x" * 50_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: a null in every column, empty, blank and long texts, repeats, and column names that
    operators might use themselves."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog", "en"),
        (2, "The quick brown fox jumps over the lazy dog", "en"),
        (3, None, None),
        (4, "", "en"),
        (5, " \n\t ", "en"),
        (None, "A text without an id", "en"),
        (7, LONG, "en"),
        (8, "一 二 三 é 😀", "zh"),
        (8, "一 二 三 é 😀", "zh"),
    ]
    clashing = [(*r, 0.5, "k", 1, 2, "t") for r in rows]
    columns = "doc_id long, text string, lang string, score double, key string, block int, fingerprint long, value string"
    return spark.createDataFrame(clashing, columns)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
