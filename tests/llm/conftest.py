import pytest

from flightlens.llm.queries import SENTENCEPIECE_MODEL
from flightlens.llm.vocabularies import read_vocabulary
from flightlens.session import overridden


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use two partitions to keep task counts low while still testing multi-partition execution."""
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with overridden(spark, conf):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(SENTENCEPIECE_MODEL)
