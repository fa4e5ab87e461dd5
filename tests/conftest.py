"""Shared fixtures: the Spark session, sample datasets and factories for small test tables."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.session import settings
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.sources.schemas import INPUT_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.compare", "tests.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        # Use a time zone far from UTC to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small sample tables with edge-case rows appended."""
    edge_cases = generate_edge_case_tables()
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        + edge_cases.get(name, [])
        for name in INPUT_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture
def feeds_of(spark: SparkSession, tmp_path) -> Callable[..., Feeds]:
    """Return a factory that builds ``Feeds`` from lists of rows keyed by table name."""
    counter = itertools.count()
    return lambda **tables: Feeds(
        spark, write_tables(tmp_path / f"in{next(counter)}", **tables)
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def create_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
