"""Fixtures for the corpus operator tests."""

import pytest

from patronage.llm import steps
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that operators materialize during a test."""
    plans, materialize = [], steps.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    return plans
