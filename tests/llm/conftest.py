"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickwarden.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tickwarden.session import clone_session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Spark session that simulates a large corpus by disabling size-based broadcasts and using small Arrow batches."""
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    )


@pytest.fixture(params=["spark", "shuffling"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``shuffling`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary_dir() -> Path:
    """Directory containing the public tokenizer vocabulary files."""
    return Path(
        os.environ.get("TOKENIZER_DIR")
        or pytest.fail("set TOKENIZER_DIR to the vocabulary files' folder")
    )


@pytest.fixture(scope="session")
def ids_of(vocabulary_dir: Path) -> Callable[[str | None], list[int]]:
    """Reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(vocabulary_dir / "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
