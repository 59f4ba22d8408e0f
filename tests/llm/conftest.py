"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Row
from thermotide.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, configure) -> None:
    """Run a test with broadcast joins, then with shuffle joins to simulate large inputs."""
    if request.param == "shuffled":
        configure(BROADCAST_LIMIT_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)


@pytest.fixture(scope="session")
def supplied(small_dir: str) -> list[Row]:
    """Return the `(doc_id, text)` rows of the smallest supplied dataset."""
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
