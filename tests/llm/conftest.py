"""Every test also checks that its task code would run on executors that lack this library."""

import inspect

import pytest
from pyspark import cloudpickle


@pytest.fixture(scope="package", autouse=True)
def portable_task_code():
    reduce = cloudpickle.CloudPickler.reducer_override

    def checked(pickler, value):
        home = (
            value.__name__
            if inspect.ismodule(value)
            else getattr(value, "__module__", "")
        )
        if str(home).startswith("locusflow"):
            assert home.startswith("locusflow.llm"), f"task code needs {value}"
        return reduce(pickler, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.CloudPickler, "reducer_override", checked)
        yield
