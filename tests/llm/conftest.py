import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables) -> str:
    return str(tables / "sf0.01")
