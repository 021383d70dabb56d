import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = {
    "en": "the of and river stone walking under bright morning house with from that open window garden".split(),
    "de": "der die und nicht straße gehen unter heller morgen haus mit von dass offenes fenster garten".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: prose, near and exact copies, repeated rows, nulls,
    empty and long texts, and columns that operators also use as names."""
    rows = [(i, prose(i, 40 + i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"src{i % 3}", None)
            for i in range(60)]
    rows += [(100, prose(1, 41), "en", "src0", 5), (101, prose(2, 42) + " again", "en", "src1", None),
             (102, None, "en", "src1", None), (103, "", None, None, 0), (104, " \t\n", "de", None, 3),
             (None, prose(5, 60), "en", "src2", None), (105, prose(7, 9000), "en", "src2", None),
             (106, "12 + 34 = 46", None, "src2", None), (7, prose(7, 47), "en", "src1", None),
             (7, prose(7, 47), "en", "src1", None)]
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("taken") for name in ("fingerprint", "size", "_id", "_copies", "component_id", "words")})


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
