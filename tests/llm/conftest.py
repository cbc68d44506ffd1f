"""Fixtures for the corpus operators."""

import os

import pytest

from floorsmith.llm import frames, recipe, tiles


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower the size thresholds to force salting and tiling on small inputs."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 8)


@pytest.fixture(scope="session")
def tokenizer_file():
    """Return the path to a public byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER)
