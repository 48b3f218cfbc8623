import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and long texts, repeats, and columns named like operator outputs."""
    words = "the quick brown fox jumps over the lazy dog while seven wizards mix bright potions near old stone towers at dawn today"
    rows = [
        (1, words, "en", "a", 0.5), (2, words, "en", "a", 0.5), (3, words + " again", "en", None, None),
        (4, None, "en", "a", None), (5, "", None, "a", None), (6, " \n\t ", "en", "a", None), (7, "x" * 50_000, "en", "b", None),
        (None, "a text without an id but with words", "en", "b", None), (8, "line one\nline one\nline one", "en", "b", None),
        (9, " ".join(f"w{i}" for i in range(9000)), None, None, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")
