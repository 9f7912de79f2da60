import os
from pathlib import Path

import pytest

from riskframe.operators import ordering
from riskframe.runtime import create_local_session


@pytest.fixture(scope="session")
def spark():
    # Mimic a cluster: Python workers cannot import the library from the working directory or the driver's PYTHONPATH.
    with pytest.MonkeyPatch.context() as env_patch:
        inherited_paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
        worker_paths = [
            folder
            for folder in inherited_paths
            if folder and not Path(folder, "riskframe").exists()
        ]
        env_patch.setenv("PYTHONPATH", os.pathsep.join(worker_paths))
        session = create_local_session(**{"spark.executorEnv.PYTHONSAFEPATH": "1"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_slices(monkeypatch):
    """Split small tables into many slices to exercise the large-table code paths."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 1)


@pytest.fixture(scope="session")
def large_data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
