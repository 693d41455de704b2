"""Shared Spark configuration for the corpus tests."""

import pytest

from tests.helpers import override_spark_conf


@pytest.fixture(autouse=True, scope="package")
def narrow_shuffles(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
