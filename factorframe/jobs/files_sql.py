"""DuckDB reference queries for the file jobs."""

from factorframe.jobs.inputs_sql import (
    FILE_VALUES,
    MODEL,
    OBSERVED,
    PARSED_LINES,
    SHAPE,
    SNAPSHOT_VALUES,
    ZEROS,
)

INGEST_RATING_FILES = f"WITH {PARSED_LINES} SELECT * FROM parsed"

AUDIT_RATING_FILES = f"""
WITH {PARSED_LINES},
    placed AS (
        SELECT *, status NOT IN ('ok', 'blank') AS bad,
               row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place,
               row_number() OVER (PARTITION BY row_id, col_id ORDER BY line_id) AS listing
        FROM parsed)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'blank') AS n_blank, count(*) FILTER (bad) AS n_malformed,
       min(place) FILTER (bad) AS first_bad_line, count(*) FILTER (rating <> floor(rating)) AS n_fractional,
       count(*) FILTER (status = 'ok' AND listing > 1) AS n_repeats, NOT bool_or(bad) AS loadable
FROM placed GROUP BY file_name"""

READ_ROW_FACTORS = f"""
WITH {FILE_VALUES}
SELECT id AS row_id, factor, value FROM file_values WHERE side = 'w' AND file_name = 'w.csv'"""

READ_COL_FACTORS = f"""
WITH {FILE_VALUES},
    h AS (SELECT * FROM file_values WHERE side = 'h' AND file_name = 'h.csv'),
    grid AS (SELECT id, unnest(range((SELECT max(factor) + 1 FROM h))) AS factor FROM (SELECT DISTINCT id FROM h))
SELECT id AS col_id, list(coalesce(value, 0) ORDER BY factor) AS features,
       (count(*) - count(value))::INT AS n_unreadable
FROM grid LEFT JOIN h USING (id, factor) GROUP BY id"""

READ_SNAPSHOTS = f"WITH {SNAPSHOT_VALUES} SELECT * FROM snapshot_values"

WRITE_ROW_FACTORS = f"""
WITH {OBSERVED}, {SHAPE}, {MODEL}
SELECT row_id AS line_no,
       array_to_string(list_transform(coalesce(w, {ZEROS}), lambda x: printf('%.4f', x)), ',') AS line
FROM (SELECT unnest(range(n)) AS row_id FROM shape) LEFT JOIN rows_stored USING (row_id)"""

WRITE_COL_FACTORS = f"""
WITH {OBSERVED}, {SHAPE}, {MODEL}
SELECT factor::INT AS line_no, col_id AS field_no, printf('%.4f', coalesce(h[factor + 1], 0)) AS field
FROM (SELECT unnest(range(m)) AS col_id FROM shape) LEFT JOIN cols_stored USING (col_id), range(10) factors(factor)"""

AUDIT_MODEL_FILES = f"""
WITH {PARSED_LINES}, {FILE_VALUES},
    rated AS (
        SELECT DISTINCT unnest(['w', 'h']) AS side, unnest([row_id, col_id]) AS id, true AS rated FROM listed_cells)
SELECT side, file_name, max(id) + 1 AS n_ids, max(factor) + 1 AS n_factors,
       (max(id) + 1) * (max(factor) + 1) - count(*) AS n_absent, count(*) - count(value) AS n_unreadable,
       count(DISTINCT id) FILTER (value <> 0) AS n_live,
       (SELECT count(*) FROM rated r WHERE r.side = file_values.side)
           - count(DISTINCT id) FILTER (value <> 0 AND rated) AS n_uncovered
FROM file_values LEFT JOIN rated USING (side, id) GROUP BY side, file_name"""

SNAPSHOT_DRIFT = f"""
WITH {SNAPSHOT_VALUES},
    before AS (SELECT * REPLACE (epoch + 1 AS epoch) FROM snapshot_values),
    moves AS (
        SELECT prefix, epoch, side, sqrt(sum(pow(coalesce(now.value, 0) - coalesce(before.value, 0), 2))) AS move
        FROM snapshot_values now FULL JOIN before USING (prefix, epoch, side, id, factor)
        GROUP BY prefix, epoch, side, id)
SELECT prefix, epoch, side, count(*) AS n_ids, count(*) FILTER (move > 0) AS n_moved,
       avg(move) AS mean_move, max(move) AS max_move
FROM moves JOIN counted USING (prefix, epoch) WHERE epoch >= 1 GROUP BY prefix, epoch, side"""

EVALUATE_SAVED_MODEL = f"""
WITH {PARSED_LINES}, {FILE_VALUES},
    w AS (SELECT id AS row_id, factor, value FROM file_values WHERE side = 'w' AND file_name = 'w.csv'),
    h AS (SELECT id AS col_id, factor, value FROM file_values WHERE side = 'h' AND file_name = 'h.csv'),
    errors AS (
        SELECT n_obs, rating_sum - coalesce(sum(w.value * h.value), 0) AS error
        FROM listed_cells LEFT JOIN w USING (row_id) LEFT JOIN h USING (col_id, factor)
        GROUP BY row_id, col_id, n_obs, rating_sum)
SELECT coalesce(sum(n_obs), 0)::BIGINT AS n_obs, count(*) AS n_cells, sum(n_obs * error * error) / sum(n_obs) AS mse
FROM errors"""

SNAPSHOT_ERROR_CURVE = f"""
WITH {PARSED_LINES}, {SNAPSHOT_VALUES},
    w AS (SELECT prefix, epoch, id AS row_id, factor, value FROM snapshot_values WHERE side = 'w'),
    h AS (SELECT prefix, epoch, id AS col_id, factor, value FROM snapshot_values WHERE side = 'h'),
    errors AS (
        SELECT prefix, epoch, n_obs, rating_sum - coalesce(sum(w.value * h.value), 0) AS error
        FROM (SELECT * FROM counted, listed_cells)
        LEFT JOIN w USING (prefix, epoch, row_id) LEFT JOIN h USING (prefix, epoch, col_id, factor)
        GROUP BY prefix, epoch, row_id, col_id, n_obs, rating_sum)
SELECT prefix, epoch, sum(n_obs * error * error) / sum(n_obs) AS mse
FROM counted LEFT JOIN errors USING (prefix, epoch) GROUP BY prefix, epoch"""
