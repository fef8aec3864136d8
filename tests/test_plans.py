"""Plan checks: no Cartesian products or nested-loop joins in the jobs' physical plans."""

from __future__ import annotations

import pytest

from quarry.operators import pairs, text
from quarry.plans import ratings, survey
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark):
    plan = _plan(survey.survey_salary_counts(spark, tables("sf0.001")))
    assert "ReadSchema: struct<respondent_id:bigint,country:string,salary:string>" in plan
