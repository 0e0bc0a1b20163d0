import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(app="tessera-tests", cores=4, shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
