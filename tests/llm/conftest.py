import pytest

from curbstar.llm.vocabularies import ByteRanks, PieceModel


@pytest.fixture(scope="session")
def byte_ranks() -> ByteRanks:
    return ByteRanks.load()


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel.load()
