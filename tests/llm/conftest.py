"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def tables(supplied) -> str:
    """Return a directory containing 1,000 documents, their labels, a benchmark and pages."""
    return str(supplied / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce shuffle partitions, since Python task startup dominates on small test inputs."""
    configure({"spark.sql.shuffle.partitions": "3"})
