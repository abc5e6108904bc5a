import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch):
    """Fail if a broadcast value references this package, which may not be installed on executors.

    Closures pickle the package's code by value, but broadcasts pickle it only by reference.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        needs_package = not isinstance(value, bytes) and b"shelfline." in pickle.dumps(
            value
        )
        assert not needs_package, "a broadcast value holds a class of this package"
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
