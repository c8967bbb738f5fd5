"""Manufacturing, university, loan and service-zone jobs against their SQL statements."""

import pytest

from branchlytics.plans import  university


def test_intakes_differ_in_their_pass_rates(spark, sf_small):
    rates = {r.pass_rate_pct for r in university.cohort_pass_rate(spark, sf_small).collect()}
    assert len(rates) > 1 and max(rates) > 5
