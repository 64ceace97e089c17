"""DuckDB reference queries that compute the final output of each streaming job in a single batch."""

from factorframe.jobs.inputs_sql import (
    EVENTS,
    MODEL,
    PARSED_LINES,
    PREDICTION,
    UPDATES,
    JOIN_VECTORS,
    utc_day,
)

DAY = 24 * 3600 * 1_000_000
LATE = f"epoch_us(received_at) - epoch_us(rated_at) > {DAY}"

STREAM_FILES_TO_CELLS = f"WITH {PARSED_LINES} SELECT * FROM listed_cells"

STREAM_INGEST_RATINGS = f"""
SELECT DISTINCT rating_id, row_id, col_id, if(isfinite(rating), rating, NULL) AS rating,
       CASE WHEN NOT coalesce(row_id >= 0 AND col_id >= 0, false) THEN 'bad_id'
            WHEN NOT coalesce(isfinite(rating), false) THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'undated'
            WHEN {LATE} THEN 'late'
            ELSE 'on_time' END AS route,
       {utc_day("received_at")} AS received_day
FROM ratings"""

STREAM_DEGREES = f"""
WITH {EVENTS}
SELECT side, id, count(*) AS degree, avg(rating) AS mean_rating, max(received_at) AS last_received_at
FROM (SELECT unnest(['w', 'h']) AS side, unnest([row_id, col_id]) AS id, rating, received_at FROM events)
GROUP BY side, id"""

STREAM_WINDOWED_ERROR = f"""
WITH {EVENTS}, {MODEL}
SELECT {utc_day("rated_at")} - days_in::INT AS window_start, count(*) AS n_obs,
       count(*) FILTER (w IS NULL OR h IS NULL) AS n_cold, sqrt(avg(pow(rating - {PREDICTION}, 2))) AS rmse
FROM events {JOIN_VECTORS}, range(7) week(days_in)
WHERE NOT {LATE} GROUP BY window_start"""

STREAM_MERGE_FACTOR_UPDATES = f"WITH {MODEL}, {UPDATES} SELECT side, id, features, update_id, n_updates FROM merged"

STREAM_SCORE_REQUESTS = f"""
WITH {MODEL}
SELECT DISTINCT request_id, row_id, col_id,
       CASE WHEN NOT coalesce(row_id >= 0 AND col_id >= 0, false) THEN 'bad_id'
            WHEN w IS NULL AND h IS NULL THEN 'cold_both'
            WHEN w IS NULL THEN 'cold_row'
            WHEN h IS NULL THEN 'cold_col'
            ELSE 'scored' END AS status,
       if(row_id >= 0 AND col_id >= 0, {PREDICTION}, NULL) AS prediction
FROM cell_requests {JOIN_VECTORS}"""

STREAM_REQUEST_FEEDBACK = f"""
WITH {EVENTS}, {MODEL},
    asked AS (
        SELECT DISTINCT request_id, row_id, col_id, requested_at, {PREDICTION} AS prediction
        FROM cell_requests {JOIN_VECTORS} WHERE row_id >= 0 AND col_id >= 0)
SELECT request_id, prediction, rating_id, rating, rating - prediction AS residual
FROM asked LEFT JOIN events
    ON events.row_id = asked.row_id AND events.col_id = asked.col_id
    AND epoch_us(rated_at) BETWEEN epoch_us(requested_at) AND epoch_us(requested_at) + {DAY}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, rating_id) = 1"""
