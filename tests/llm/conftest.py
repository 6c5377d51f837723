import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions: the operators' many small steps each write a file per partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
