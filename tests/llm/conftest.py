import pytest

from tests.llm.support import TextGenerator


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator(7)
