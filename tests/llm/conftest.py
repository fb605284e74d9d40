import pytest

# Columns that operators add or use themselves; they must not disturb an input that already has them.
CLASHING = {"score": "x", "lang_pred": "x", "kept": "x", "text_key": "x", "row_key": "x", "size": "x", "start": "x", "shard": "x", "component": "x"}


@pytest.fixture
def docs_of(spark):
    """Documents with the given texts, made up for the test, and columns whose names operators use as well."""
    def build(texts, langs=None, sources=None, ids=None):
        rows = [(ids[i] if ids else i, t, (langs or ["en"] * len(texts))[i], (sources or ["a"] * len(texts))[i], *CLASHING.values())
                for i, t in enumerate(texts)]
        schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(rows, schema).repartition(3)
    return build
