from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloakroom.functions.fakes import NameWords
from cloakroom.functions.secret import Secret
from cloakroom.operators.anonymization import Anonymizer
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import TABLE_SCHEMAS
from cloakroom.sources.tables import Warehouse
from tests.helpers import ReferenceDataset
from tests.odd_tables import make_minimal_tables, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs many short queries, so favor fast JIT compilation and low overhead over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    session = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> ReferenceDataset:
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> ReferenceDataset:
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> ReferenceDataset:
    data_dir = tmp_path_factory.mktemp("odd")
    write_tables(make_edge_case_tables(), data_dir)
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def bare(tmp_path_factory) -> ReferenceDataset:
    data_dir = tmp_path_factory.mktemp("bare")
    write_tables(make_minimal_tables(), data_dir)
    return ReferenceDataset(data_dir)


@pytest.fixture(params=["sample", "odd"])
def data(request) -> ReferenceDataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[Callable, str], Future[pa.Table]]:
    """Run each selected test's ``query`` on its ``dataset`` concurrently and return the result futures."""

    def run_query(query: Callable, data_dir: str) -> pa.Table:
        return query(spark.newSession(), data_dir).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["query"], params["dataset"]) for params in test_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, name): pool.submit(
                run_query, query, request.getfixturevalue(name).dir
            )
            for query, name in cases
        }


@pytest.fixture
def given(spark, odd) -> Callable[[str], DataFrame]:
    """Return a function that reads an edge-case table by name."""
    return Dataset(spark, odd.dir).read


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that takes a schema (DDL string or known table name) and rows.

    Rows may be tuples or dicts. Omitted fields are null.
    """

    def create_df(schema: str, rows) -> DataFrame:
        struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
        records = [
            row if isinstance(row, dict) else dict(zip(struct.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def anonymizer(given) -> Anonymizer:
    return Anonymizer(
        NameWords.from_table(given("fake_words")),
        Secret("a seed made up for the tests"),
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Simulate large inputs by disabling broadcast joins and partition coalescing and using small file splits."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxPartitionBytes": 4096,
        }
    )
