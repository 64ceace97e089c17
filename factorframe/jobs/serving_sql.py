"""DuckDB reference queries for the serving jobs. They enumerate all pairs, so use them only on small tables."""

from factorframe.jobs.inputs_sql import (
    MODEL,
    OBSERVED,
    PREDICTION,
    UPDATES,
    JOIN_VECTORS,
    utc_day,
)

DIRECTED_COLUMNS = (
    "directed AS (SELECT * FROM cols_stored WHERE list_max(h) > 0 OR list_min(h) < 0)"
)

TOP_RECOMMENDATIONS = f"""
WITH {OBSERVED}, {MODEL},
    pairs AS (SELECT row_id, col_id, list_dot_product(w, h) AS score FROM rows_stored, cols_stored)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, col_id)::INT AS place, col_id, score
FROM pairs ANTI JOIN observed USING (row_id, col_id) QUALIFY place <= 10"""

SIMILAR_COLUMNS = f"""
WITH {MODEL}, {DIRECTED_COLUMNS},
    pairs AS (
        SELECT a.col_id, b.col_id AS neighbor_id, list_cosine_similarity(a.h, b.h) AS cosine
        FROM directed a JOIN directed b ON a.col_id <> b.col_id)
SELECT col_id, row_number() OVER (PARTITION BY col_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS place,
       neighbor_id, cosine
FROM pairs QUALIFY place <= 10"""

CO_RATED_COLUMNS = f"""
WITH {OBSERVED}, {MODEL}, {DIRECTED_COLUMNS},
    cells AS (
        SELECT *, count(*) OVER (PARTITION BY col_id) AS raters FROM (SELECT DISTINCT row_id, col_id FROM observed)),
    pairs AS (
        SELECT a.col_id, b.col_id AS neighbor_id, count(*) AS n_common,
               count(*) / (a.raters + b.raters - count(*)) AS jaccard
        FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.col_id <> b.col_id
        GROUP BY a.col_id, b.col_id, a.raters, b.raters HAVING count(*) >= 3),
    best AS (
        SELECT *, row_number() OVER (PARTITION BY col_id ORDER BY jaccard DESC, neighbor_id)::INT AS place
        FROM pairs QUALIFY place <= 10)
SELECT best.col_id, place, neighbor_id, n_common, jaccard, list_cosine_similarity(a.h, b.h) AS cosine
FROM best LEFT JOIN directed a ON a.col_id = best.col_id LEFT JOIN directed b ON b.col_id = neighbor_id"""

SCORE_REQUESTS_AS_OF = f"""
WITH {MODEL}, {UPDATES},
    asked AS (
        SELECT request_id, requested_at, unnest(['w', 'h']) AS side, unnest([row_id, col_id]) AS id
        FROM (SELECT DISTINCT * FROM cell_requests)),
    in_force AS (
        SELECT request_id, asked.side, update_id, coalesce(updates.features, stored.features) AS features
        FROM asked
        LEFT JOIN stored ON stored.side = asked.side AND stored.id = asked.id AND asked.id >= 0
        LEFT JOIN updates ON updates.side = asked.side AND updates.id = asked.id AND emitted_at <= requested_at
        QUALIFY row_number() OVER (PARTITION BY request_id, asked.side ORDER BY emitted_at DESC, update_id DESC) = 1)
SELECT request_id, w.update_id AS w_update_id, h.update_id AS h_update_id,
       coalesce(list_dot_product(w.features, h.features), 0) AS prediction
FROM in_force w JOIN in_force h USING (request_id) WHERE w.side = 'w' AND h.side = 'h'"""

HOLDOUT_RECOMMENDATION_RECALL = f"""
WITH {OBSERVED}, {MODEL},
    dated AS (SELECT row_id, col_id, date_trunc('month', {utc_day("received_at")}) AS month_start FROM observed),
    history AS (SELECT row_id, col_id FROM dated QUALIFY month_start < max(month_start) OVER ()),
    targets AS (SELECT row_id, col_id FROM dated EXCEPT SELECT * FROM history),
    recommended AS (
        SELECT row_id, col_id FROM (SELECT * FROM rows_stored, cols_stored) ANTI JOIN history USING (row_id, col_id)
        WHERE row_id IN (SELECT row_id FROM targets)
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY list_dot_product(w, h) DESC, col_id) <= 10)
SELECT row_id, count(t.col_id) AS n_targets, count(r.col_id)::INT AS n_recommended,
       count(t.col_id + r.col_id)::INT AS n_hits, n_hits / 10 AS precision_at_10, n_hits / n_targets AS recall_at_10
FROM targets t FULL JOIN recommended r USING (row_id, col_id) GROUP BY row_id HAVING n_targets > 0"""

CORRECT_WITH_NEIGHBORS = f"""
WITH {OBSERVED}, {MODEL},
    cells AS (
        SELECT row_id, col_id, rating, {PREDICTION} AS base_prediction, (row_id % 5 + col_id % 5) % 5 = 0 AS held_out
        FROM (SELECT row_id, col_id, avg(rating) AS rating FROM observed GROUP BY ALL) {JOIN_VECTORS}),
    known AS (SELECT row_id, col_id, rating - base_prediction AS e FROM cells WHERE NOT held_out),
    related AS (
        SELECT a.col_id, b.col_id AS neighbor_id,
               (count(*) - 1) / (count(*) + 99) * sum(a.e * b.e) / nullif(sqrt(sum(a.e * a.e) * sum(b.e * b.e)), 0) AS s
        FROM known a JOIN known b USING (row_id) GROUP BY a.col_id, b.col_id HAVING s > 0),
    neighbors AS (
        SELECT cells.row_id, cells.col_id, s, e
        FROM cells JOIN known USING (row_id)
        JOIN related ON related.col_id = cells.col_id AND neighbor_id = known.col_id
        WHERE held_out
        QUALIFY row_number() OVER (
            PARTITION BY cells.row_id, cells.col_id ORDER BY round(s, 9) DESC, neighbor_id) <= 20)
SELECT row_id, col_id, rating, base_prediction, count(s)::INT AS n_neighbors,
       base_prediction + coalesce(sum(s * e) / (0.1 + sum(s)), 0) AS prediction
FROM cells LEFT JOIN neighbors USING (row_id, col_id) WHERE held_out GROUP BY row_id, col_id, rating, base_prediction"""
