import pytest

WORDS = ("amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron", "inlet", "jetty", "knoll", "larch",
         "maple", "north", "otter", "plume", "quill", "river", "stone", "thorn", "umbra", "vivid", "woven", "yield")


@pytest.fixture(scope="session")
def prose():
    """Invented prose of a given number of words; the same seed gives the same text."""
    import random

    def make(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + draw.choice(("", "s", "ed", "ly", "ing")) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A table like ``documents`` with columns that clash with names the operators use."""
    def make(rows):
        full = [(doc_id, text, source, doc_id, 0.5, "x", 1) for doc_id, text, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, fingerprint long, score double, component_id string, count int")

    return make
