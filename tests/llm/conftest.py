import pytest
from hypothesis import HealthCheck, settings

from duewatch.llm.vocabulary import read_vocabulary

settings.register_profile(
    "repeatable",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokens() -> list[bytes]:
    return read_vocabulary()
