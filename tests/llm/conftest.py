import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of ``(doc_id, text)`` or ``(doc_id, text, source)`` rows made up for a test."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: distinct words numbered from a start."""
    return lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
