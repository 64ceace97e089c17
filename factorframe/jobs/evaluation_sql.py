"""DuckDB reference queries for the evaluation jobs."""

from factorframe.jobs.inputs_sql import DEGREES, SCORED

PREDICT_RATINGS = f"WITH {SCORED} SELECT rating_id, row_id, col_id, rating, prediction, residual, cold FROM scored"

LOSS_AND_RMSE = f"""
WITH {SCORED}, {DEGREES},
    fit AS (
        SELECT count(*) AS n_obs, coalesce(sum(residual * residual), 0) AS loss, sqrt(avg(residual * residual)) AS rmse
        FROM scored),
    lengths AS (
        SELECT 0.1 * coalesce(sum(list_dot_product(features, features)), 0) AS penalty
        FROM stored JOIN degrees USING (side, id))
SELECT *, loss + penalty AS objective FROM fit, lengths"""

RECONSTRUCTION_ERROR = f"""
WITH {SCORED},
    errors AS (
        SELECT residual, sum(rating) OVER cell - prediction AS summed, row_number() OVER cell AS listing
        FROM scored WINDOW cell AS (PARTITION BY row_id, col_id))
SELECT unnest(['sum', 'keep']) AS duplicates, count(*) AS n_obs, count(*) FILTER (listing = 2) AS n_repeated_cells,
       unnest([avg(summed * summed), avg(residual * residual)]) AS mse
FROM errors"""

OBJECTIVE_GRADIENTS = f"""
WITH {SCORED},
    ends AS (
        SELECT 'w' AS side, row_id AS id, w AS own, h AS other, residual FROM scored
        UNION ALL
        SELECT 'h', col_id, h, w, residual FROM scored)
SELECT side, id, factor::INT AS factor,
       -2 * coalesce(sum(residual * other[factor + 1]), 0) + 0.2 * coalesce(any_value(own[factor + 1]), 0) AS gradient
FROM ends, range(10) factors(factor) GROUP BY side, id, factor"""

ERROR_BY_DEGREE = f"""
WITH {SCORED},
    banded AS (
        SELECT residual, pow(2, floor(log2(count(*) OVER (PARTITION BY row_id))))::BIGINT AS by_row,
               pow(2, floor(log2(count(*) OVER (PARTITION BY col_id))))::BIGINT AS by_col
        FROM scored)
SELECT coalesce(by_row, 0) AS row_band, coalesce(by_col, 0) AS col_band, count(*) AS n_obs,
       avg(residual) AS mean_residual, sqrt(avg(residual * residual)) AS rmse
FROM banded GROUP BY CUBE (by_row, by_col) HAVING count(*) > 0"""

WORST_FIT_IDS = f"""
WITH {SCORED},
    ids AS (
        SELECT side, id, count(*) AS n_obs, sum(residual * residual) AS loss,
               first(rating_id ORDER BY abs(residual) DESC, rating_id) AS worst_rating_id
        FROM (SELECT unnest(['w', 'h']) AS side, unnest([row_id, col_id]) AS id, rating_id, residual FROM scored)
        GROUP BY side, id)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY loss DESC, id)::INT AS place, id, n_obs, loss,
       loss / nullif(sum(loss) OVER (PARTITION BY side), 0) AS loss_share, worst_rating_id
FROM ids QUALIFY place <= 100"""

BASELINE_ERRORS = f"""
WITH {SCORED},
    means AS (
        SELECT rating, prediction, avg(rating) OVER () AS overall,
               (sum(rating) OVER own_row - sum(rating) OVER cell)
                   / nullif(count(*) OVER own_row - count(*) OVER cell, 0) AS by_row,
               (sum(rating) OVER own_col - sum(rating) OVER cell)
                   / nullif(count(*) OVER own_col - count(*) OVER cell, 0) AS by_col
        FROM scored
        WINDOW own_row AS (PARTITION BY row_id), own_col AS (PARTITION BY col_id),
               cell AS (PARTITION BY row_id, col_id)),
    predictors(place, predictor) AS (VALUES (1, 'model'), (2, 'global_mean'), (3, 'row_mean'), (4, 'col_mean')),
    errors AS (
        SELECT unnest([1, 2, 3, 4]) AS place,
               rating - unnest([prediction, overall, coalesce(by_row, overall), coalesce(by_col, overall)]) AS error
        FROM means)
SELECT predictor, count(error) AS n_obs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM predictors LEFT JOIN errors USING (place) GROUP BY predictor"""

RANKING_QUALITY = f"""
WITH {SCORED},
    cells AS (SELECT row_id, col_id, prediction, greatest(avg(rating), 0) AS gain FROM scored GROUP BY ALL),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY prediction DESC, col_id) AS place,
               row_number() OVER (PARTITION BY row_id ORDER BY gain DESC) AS ideal
        FROM cells)
SELECT row_id, count(*) AS n_cells, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
FROM placed GROUP BY row_id HAVING count(*) >= 2"""

PREDICTION_CALIBRATION = f"""
WITH {SCORED},
    binned AS (
        SELECT *, (20 * (row_number() OVER (ORDER BY prediction, rating_id) - 1) // count(*) OVER ())::INT AS bin
        FROM scored WHERE NOT cold)
SELECT bin, count(*) AS n_obs, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
FROM binned GROUP BY bin"""
