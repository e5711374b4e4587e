"""Shared pytest fixtures for the SparkSession, test data directories and deployed model."""

import os

import pytest

from tests import plain, samples
from tidemark import build_session
from tidemark.plans import inputs, learning
from tidemark.sources import versions


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
    }
    with build_session(
        "tidemark tests", spark_conf | {"spark.driver.memory": "4g"}
    ) as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write the edge-case tables from :mod:`tests.samples` and return their directory."""
    return samples.write_tables(tmp_path_factory.mktemp("odd"), samples.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(samples.TABLES, [])
    )


@pytest.fixture(scope="session")
def validation(spark, odd_tables) -> dict:
    """Train and deploy a small tree ensemble on the edge-case tables, and return its validation report."""
    return (
        learning.census_train_validate(spark, odd_tables, samples.SMALL_TREE_SETTINGS)
        .first()
        .asDict()
    )


@pytest.fixture(scope="session")
def deployed(spark, odd_tables, validation) -> plain.ReferenceModel:
    """Load the deployed model as a reference model that can be evaluated without Spark."""
    _, path = versions.resolve_version(
        spark, inputs.deployment_folder(spark, odd_tables, samples.SMALL_TREE_SETTINGS)
    )
    return plain.ReferenceModel(
        plain.ReferencePreprocessor(plain.get_complete_records(samples.CENSUS)),
        f"{path}/trees",
    )
