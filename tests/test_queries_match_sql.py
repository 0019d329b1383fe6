"""Every query with a SQL formulation gives the same rows as DuckDB running
that SQL over the same Parquet tables, on the small sample and on the sample
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from forecourt.operators import quality
from forecourt.plans import queries as q


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["streaming_daily_sales", "streaming_daily_sales_late_rows", "streaming_lake_ingest",
                                  "streaming_quality_monitor"])
def test_streaming_queries_match_sql(spark, name, scale):
    root = data_dir(scale)
    assert_matches_sql(getattr(q, name)(spark, root), root, getattr(q, name.upper() + "_SQL"))
