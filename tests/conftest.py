import os
import tempfile

import pytest

from stormlens.schema import RAW_POST_DDL
from stormlens.session import build_session

POSTS_DDL = RAW_POST_DDL + ", received_at timestamp, source_file string"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stormlens-test-")
    s = build_session("local[4]", app_name="stormlens-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="stormlens-case-")


def make_posts(spark, rows):
    """Raw posts from partial dicts; absent fields are null."""
    schema = spark.createDataFrame([], POSTS_DDL).schema
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
