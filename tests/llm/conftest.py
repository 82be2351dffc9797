import pytest

from spreadloom.llm import count_min
from spreadloom.llm.queries import load_training_tokenizer
from spreadloom.operators.joins import BROADCAST_SETTING
from tests.llm.corpora import make_edge_case_rows, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, make_edge_case_rows()).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, []).cache()


@pytest.fixture(scope="session")
def tokenizer():
    return load_training_tokenizer()


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as it would on a large corpus."""
    overrides = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["direct", "banded"])
def either_route(request, monkeypatch):
    """Run with a direct shuffle to slices, then with the banded one used on very large corpora."""
    monkeypatch.setattr(
        count_min, "BAND_BYTES", 1 if request.param == "direct" else 1 << 40
    )
