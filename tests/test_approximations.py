"""Test that sketch-based queries stay within their documented error bounds."""

from itertools import product

import numpy as np
import pytest

from lossrun.queries import (
    cleaning_sql,
    customers,
    customers_sql,
    profiling,
    profiling_sql,
)
from lossrun.schema import NUMBER_COLUMNS
from tests.support import assert_same_table, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approximate_profile(spark, tables):
    estimates = {
        row[0]: row for row in profiling.approx_profile(spark, tables).collect()
    }
    parsed = run_sql(cleaning_sql.PARSE_RAW_CLAIMS, tables)
    for exact in run_sql(profiling_sql.PROFILE_COLUMNS, tables).to_pylist():
        name, non_null_count, distinct, *quartiles = estimates[exact["column_name"]]
        assert non_null_count == len(parsed) - exact["missing_count"]
        assert abs(distinct - exact["distinct_count"]) <= max(
            0.03 * exact["distinct_count"], 1
        )
        if name not in NUMBER_COLUMNS:
            assert quartiles == [None] * 3
            continue
        values = np.array(parsed[name].drop_null().to_pylist(), dtype=float)
        for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert quartile in values
            lower_rank = (values < quartile).mean()
            upper_rank = (values <= quartile).mean()
            assert lower_rank - 0.001 <= probability <= upper_rank + 0.001


def test_approximate_rfm_scores(spark, tables):
    scores = customers.approx_rfm_scores(spark, tables).toArrow().sort_by("customer_id")
    exact = run_sql(customers_sql.SEGMENT_CUSTOMERS, tables).sort_by("customer_id")
    exact_columns = ["customer_id", "recency", "frequency", "monetary", "f_score"]
    assert_same_table(scores.select(exact_columns), exact.select(exact_columns))
    if len(exact) > 1000:
        for name in ("r_score", "m_score"):
            assert (scores[name].to_numpy() != exact[name].to_numpy()).mean() < 0.003

    r_score = scores["r_score"].to_numpy()
    m_score = scores["m_score"].to_numpy()
    quintiles = {"recency": 6 - r_score, "monetary": m_score}
    tolerance = 0.001 * len(scores) + 1
    for (measure, quintile), k in product(quintiles.items(), range(1, 5)):
        values = np.array(scores[measure].to_pylist(), dtype=float)
        boundary = values[quintile <= k].max()
        lower_rank = (values < boundary).sum()
        upper_rank = (values <= boundary).sum()
        assert lower_rank - tolerance <= k * len(values) / 5 <= upper_rank + tolerance


def test_approximate_sliced_retention(spark, tables):
    key = ["policy_type", "location_state", "cohort_month", "cohort_index"]
    statement = f"""
    WITH sliced AS (
        SELECT * REPLACE (unnest([policy_type, policy_type, '(all)', '(all)']) AS policy_type,
            unnest([location_state, '(all)', location_state, '(all)']) AS location_state)
        FROM ({customers_sql.COHORT_CLAIMS})
    )
    FROM (SELECT {", ".join(key)}, count(*) claim_count,
              count(DISTINCT customer_id) active_customers
          FROM sliced WHERE cohort_index >= 0 GROUP BY ALL)
    NATURAL JOIN (SELECT {", ".join(key[:3])}, count(DISTINCT customer_id) cohort_size
                  FROM sliced GROUP BY ALL)
    """
    sort_keys = [(name, "ascending") for name in key]
    exact = run_sql(statement, tables).sort_by(sort_keys)
    approx = (
        customers.approx_sliced_retention(spark, tables).toArrow().sort_by(sort_keys)
    )
    assert_same_table(
        approx.select([*key, "claim_count"]), exact.select([*key, "claim_count"])
    )
    for name in ("active_customers", "cohort_size"):
        expected = exact[name].to_numpy()
        assert (
            np.abs(approx[name].to_numpy() - expected) <= np.maximum(0.04 * expected, 1)
        ).all()
    assert (
        0
        < approx["retention"].to_numpy().min()
        <= approx["retention"].to_numpy().max()
        <= 1
    )
