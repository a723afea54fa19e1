import pytest


@pytest.fixture
def short_stretches(monkeypatch) -> None:
    """Make kernels split texts into chunks of a few words. Only affects kernels run in the test process."""
    monkeypatch.setattr("cohortwise.llm.texts.STRETCH_BYTES", 40)
