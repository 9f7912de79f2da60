import pytest

from riskframe.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so small lookup tables use the same shuffle joins as large ones."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
