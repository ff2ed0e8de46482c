"""Every expression must return the same values with and without ANSI mode."""

import pytest

from tests.support import settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
