import re

import pytest

from creditloom.runtime.scratch import Scratch


@pytest.fixture
def only_built_ins(monkeypatch):
    """Fail the test if the plan of any materialized intermediate result would run Python on the executors."""
    original_keep = Scratch.keep

    def keep_with_plan_check(scratch, df, *partition_by):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
        return original_keep(scratch, df, *partition_by)

    monkeypatch.setattr(Scratch, "keep", keep_with_plan_check)
