import pytest

from ledgerwood.session import overridden


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
