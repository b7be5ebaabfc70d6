import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def task_code_needs_no_installed_library(monkeypatch):
    """Assert that pickled tasks reference no stopclock submodule outside stopclock.llm.

    Local workers can import the library but cluster executors cannot, so such references would otherwise go unnoticed.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, value):
        pickled = original_dumps(serializer, value)
        assert not re.findall(rb"stopclock\.(?!llm)[a-z]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
