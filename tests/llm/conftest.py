import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from tests.support import changed_settings


class LibraryBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "shelfscope"
        ), f"a task needs {module}.{name} installed"
        return super().find_class(module, name)


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use few shuffle partitions, as per-task Python startup dominates on these small tables."""
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Assert that every task can be deserialized on an executor without shelfscope installed."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        # A large task is pickled once, then again as a Broadcast handle to those bytes.
        if not isinstance(task, Broadcast):
            LibraryBlockingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
