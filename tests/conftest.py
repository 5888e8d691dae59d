import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(
        "local[*]", "tessera-tests", 8, checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.tessera.output.dir": os.path.join(scratch, "out"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
