"""DuckDB reference queries for the matrix jobs."""

from factorframe.jobs.inputs_sql import DEGREES, EVENTS, OBSERVED, SHAPE

MATRIX_STATS = f"""
WITH {OBSERVED}
SELECT count(*) AS n_obs, (SELECT count(*) FROM ratings) - count(*) AS n_rejected,
       coalesce(max(row_id) + 1, 0) AS n_rows, coalesce(max(col_id) + 1, 0) AS n_cols,
       count(DISTINCT row_id) AS rows_seen, count(DISTINCT col_id) AS cols_seen,
       count(DISTINCT (row_id, col_id)) AS n_cells,
       count(DISTINCT (row_id, col_id)) / ((max(row_id) + 1)::DOUBLE * (max(col_id) + 1)) AS density,
       avg(rating) AS mean_rating
FROM observed"""

AXIS_DEGREES = f"WITH {OBSERVED}, {DEGREES} SELECT * FROM degrees"

RATINGS_WITH_DEGREES = f"""
WITH {OBSERVED}
SELECT rating_id, row_id, col_id, rating,
       count(*) OVER (PARTITION BY row_id) AS row_degree, count(*) OVER (PARTITION BY col_id) AS col_degree
FROM observed"""

COALESCE_CELLS = f"""
WITH {OBSERVED}
SELECT row_id, col_id, sum(rating) AS rating_sum, count(*) AS n_obs FROM observed GROUP BY row_id, col_id"""


def _strata(block_counts: list[int]) -> str:
    return f"""{OBSERVED}, {SHAPE},
    grids AS (SELECT unnest({block_counts}) AS d),
    blocked AS (
        SELECT *, (row_id // ((n + d - 1) // d))::INT AS row_block, (col_id // ((m + d - 1) // d))::INT AS col_block
        FROM observed, shape, grids),
    strata AS (SELECT *, (row_block - col_block + d) % d AS stratum FROM blocked)"""


STRATIFY_RATINGS = f"""
WITH {_strata([3])}
SELECT rating_id, row_id, col_id, rating, row_block, col_block, stratum FROM strata"""

SELECT_STRATUM = f"""
WITH {_strata([3])},
    visits AS (
        SELECT *, row_number() OVER (PARTITION BY row_block ORDER BY rating_id) - 1 AS visit_no
        FROM strata WHERE stratum = 1)
SELECT row_block, visit_no, rating_id, row_id, col_id, t // 3 + visit_no AS step_no,
       pow(100 + t // 3 + visit_no, -0.6) AS step_size
FROM visits"""

BLOCK_LOAD_PROFILE = f"""
WITH {_strata([2, 3, 8, 32])},
    blocks AS (
        SELECT d, stratum, count(*) AS size, count(DISTINCT row_id) + count(DISTINCT col_id) AS vectors
        FROM strata GROUP BY d, stratum, row_block)
SELECT d AS num_blocks, stratum::INT AS stratum, coalesce(sum(size), 0)::BIGINT AS n_obs,
       count(size)::INT AS blocks_used, coalesce(max(size), 0) AS max_block_obs,
       coalesce(max(vectors), 0) AS max_block_vectors, max(size) * d / sum(size) AS imbalance
FROM (SELECT d, unnest(range(d)) AS stratum FROM grids) LEFT JOIN blocks USING (d, stratum)
GROUP BY d, stratum"""

BALANCED_BLOCK_RANGES = f"""
WITH {OBSERVED}, {SHAPE}, {DEGREES},
    placed AS (
        SELECT *, (32 * (sum(degree) OVER (PARTITION BY side ORDER BY id) - degree) // t)::INT AS block
        FROM degrees, shape)
SELECT side, block, min(id) AS first_id, max(id) AS last_id, count(*) AS n_ids, sum(degree)::BIGINT AS n_obs
FROM placed GROUP BY side, block"""

COMPACT_IDS = f"""
WITH {OBSERVED}
SELECT rating_id, row_id, col_id, rating,
       dense_rank() OVER (ORDER BY row_id) - 1 AS row_index, dense_rank() OVER (ORDER BY col_id) - 1 AS col_index
FROM observed"""

UPSERT_RATING_CELLS = f"""
WITH {EVENTS}
SELECT row_id, col_id, rating, rating_id, rated_at, count(*) OVER (PARTITION BY row_id, col_id) AS n_versions
FROM events
QUALIFY row_number() OVER (PARTITION BY row_id, col_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1"""
