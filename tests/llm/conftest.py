import random

import pytest


@pytest.fixture(scope="session")
def invented():
    """Makes texts of invented words, for tests only."""
    def make(seed: int, words: int, vocabulary: int = 4000) -> list[str]:
        pick = random.Random(seed)
        return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]
    return make
