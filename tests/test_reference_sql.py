"""Each batch report equals its DuckDB reference text over the same tables."""

from __future__ import annotations

import pytest

from cardstream.plans import batch, reference_sql
from compare import diff, duckdb_frame

# Gold analyses are registered as streaming jobs; their batch forms carry the suffix.
_FUNCTION_NAME = {n: n + "_batch" for n in (
    "hourly_patterns", "city_performance", "merchant_performance", "fraud_patterns",
    "user_behavior", "weekend_analysis")}


def _function(name):
    return getattr(batch, _FUNCTION_NAME.get(name, name))


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference(spark, sf001, name):
    ref = duckdb_frame(sf001, reference_sql.reference_sql(name))
    got = _function(name)(spark, sf001).toPandas()
    assert diff(got, ref) is None, diff(got, ref)
