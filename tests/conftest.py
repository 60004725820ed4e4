import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from souk.schemas import BY_SOURCE


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="souk-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("souk-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples."""
    return os.environ["TEST_DATA_DIR"]


def write_extracts(folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write raw extracts (all text) as Parquet files named after their source."""
    os.makedirs(folder, exist_ok=True)
    for source, rows in tables.items():
        columns = BY_SOURCE[source].columns
        arrays = {c: pa.array([r[i] for r in rows], type=pa.string()) for i, c in enumerate(columns)}
        pq.write_table(pa.table(arrays), f"{folder}/{source}.parquet")
    return folder
