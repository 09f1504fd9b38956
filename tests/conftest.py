import tempfile

import pytest

from clickpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("clickpulse-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Tests run in local mode, where a scratch checkpoint folder is fine.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
