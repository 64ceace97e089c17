"""DuckDB reference queries for the factor table jobs."""

from factorframe.jobs.inputs_sql import (
    DEGREES,
    MODEL,
    OBSERVED,
    SCORED,
    SHAPE,
    UPDATES,
    ZEROS,
)


def _uniform_sql(salt: str) -> str:
    return f"(('0x' || md5(concat_ws(':', 42, side, id, factor, '{salt}'))[:8])::BIGINT + 0.5::DOUBLE) / 4294967296"


INIT_FACTORS = f"""
WITH {OBSERVED}, {DEGREES}
SELECT side, id, factor::INT AS factor, 0.01 * sqrt(-2 * ln({_uniform_sql("a")})) * cos(2 * pi() * {_uniform_sql("b")}) AS value
FROM degrees, range(10) factors(factor)"""

DENSIFY_FACTORS = f"""
WITH {OBSERVED}, {SHAPE}, {MODEL},
    ids AS (SELECT 'w' AS side, unnest(range(n)) AS id FROM shape UNION ALL SELECT 'h', unnest(range(m)) FROM shape)
SELECT side, id, coalesce(features, {ZEROS}) AS features, features IS NULL AS zero_filled
FROM ids LEFT JOIN stored USING (side, id)"""

MERGE_FACTOR_UPDATES = f"""
WITH {MODEL}, {UPDATES}
SELECT side, id, factor::INT AS factor, features[factor + 1] AS value,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS action, update_id
FROM merged, range(10) factors(factor)"""

GATE_MODEL_UPDATE = f"""
WITH {SCORED}, {UPDATES},
    errors AS (
        SELECT abs(residual) AS old, abs(rating - coalesce(list_dot_product(new_w, new_h), 0)) AS new
        FROM scored
        LEFT JOIN (SELECT id AS row_id, features AS new_w FROM merged WHERE side = 'w') USING (row_id)
        LEFT JOIN (SELECT id AS col_id, features AS new_h FROM merged WHERE side = 'h') USING (col_id))
SELECT count(*) AS n_obs, count(*) FILTER (old - new > 1e-9) AS n_better, count(*) FILTER (new - old > 1e-9) AS n_worse,
       sqrt(avg(old * old)) AS rmse_current, sqrt(avg(new * new)) AS rmse_candidate,
       coalesce(rmse_candidate < rmse_current, false) AS published
FROM errors"""
