"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, "
          "row int, score string, tokens int, key int, bits string")
SENTENCES = {
    "en": "the river runs under the old bridge and the children watch it from the shore",
    "de": "der Fluss fließt unter der alten Brücke und die Kinder schauen vom Ufer aus zu",
}


def _document(doc_id, text, lang="en", source="src1"):
    """A row with extra columns whose names operators might use themselves."""
    return (doc_id, text, lang, source, len(text or ""), 7, "x", -1, None, "y")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs everywhere, empty and very long texts, repeated rows and repeated ids."""
    rows = [_document(i, " ".join([SENTENCES[lang]] * (i % 3 + 1)) + f"\nnumber {i} of many", lang)
            for i, lang in enumerate(["en", "de"] * 10)]
    rows += [
        _document(100, None), _document(101, ""), _document(102, " \t\n\x0b \n"),
        _document(103, "🙂 … 123 !!!", None, None), _document(104, "word " * 30_000, "en", None),
        _document(105, "x" * 50_000), _document(106, "Das ist gut\r\nund schön", "de"),
        _document(107, "the same text twice over"), _document(107, "the same text twice over"),
        _document(108, "one id"), _document(108, "but two texts with this id"),
        _document(None, "a text without an id"), _document(None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
