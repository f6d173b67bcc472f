"""Helpers for comparing job output with reference SQL queries."""

import inspect
import math

import pytest


def selected_names(request: pytest.FixtureRequest) -> set[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture's current parameter."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    return {
        params["name"]
        for params in test_params
        if params.get(request.fixturename) == request.param
    }


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
