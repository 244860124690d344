import decimal
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["trip_records", "weather_obs", "zone_census", "daily_features", "documents"]


@pytest.fixture(scope="session")
def spark():
    from cabflow.session import build_session, ensure_checkpoint_dir

    session = build_session("local[*]", 8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="cabflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest table folder."""
    return f"{data_root}/sf0.001"


@pytest.fixture
def scratch():
    """A fresh local folder for one test's files."""
    return tempfile.mkdtemp(prefix="cabflow-test-")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return str(v)


def rows_of(records):
    """Rows as sorted tuples of normalized values, for order-free comparison."""
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
