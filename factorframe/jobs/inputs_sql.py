"""DuckDB SQL fragments for shared job inputs. Most constants define one or more common table expressions."""

ZEROS = "[0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[]"
IS_VALID_VECTOR = (
    "len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10"
)


def _parse_number(field: str, pattern: str, sql_type: str) -> str:
    unquoted = f"""regexp_replace(trim({field}, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\\1')"""
    return f"if(regexp_full_match({unquoted}, '{pattern}'), try_cast({unquoted} AS {sql_type}) + 0, NULL)"


def parse_decimal(field: str) -> str:
    """Return SQL that parses a text field as a DOUBLE, or null if it is not in plain decimal notation."""
    return _parse_number(field, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")


def parse_integer(field: str) -> str:
    """Return SQL that parses a text field as a BIGINT, or null if it is invalid."""
    return _parse_number(field, "[+-]?[0-9]+", "BIGINT")


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


OBSERVED = "observed AS (SELECT * FROM ratings WHERE row_id >= 0 AND col_id >= 0 AND isfinite(rating))"

EVENTS = f"{OBSERVED}, events AS (SELECT DISTINCT * FROM observed)"

SHAPE = "shape AS (SELECT count(*) AS t, max(row_id) + 1 AS n, max(col_id) + 1 AS m FROM observed)"

DEGREES = """degrees AS (
    SELECT 'w' AS side, row_id AS id, count(*) AS degree FROM observed GROUP BY row_id
    UNION ALL
    SELECT 'h', col_id, count(*) FROM observed GROUP BY col_id)"""

MODEL = f"""
    rows_stored AS MATERIALIZED (SELECT row_id, features AS w FROM row_factors WHERE {IS_VALID_VECTOR}),
    cols_stored AS MATERIALIZED (SELECT col_id, features AS h FROM col_factors WHERE {IS_VALID_VECTOR}),
    stored AS (
        SELECT 'w' AS side, row_id AS id, w AS features FROM rows_stored
        UNION ALL
        SELECT 'h', col_id, h FROM cols_stored)"""

PREDICTION = "coalesce(list_dot_product(w, h), 0)"

JOIN_VECTORS = (
    "LEFT JOIN rows_stored USING (row_id) LEFT JOIN cols_stored USING (col_id)"
)

SCORED = f"""{OBSERVED}, {MODEL},
    scored AS (
        SELECT *, {PREDICTION} AS prediction, rating - {PREDICTION} AS residual, w IS NULL OR h IS NULL AS cold
        FROM observed {JOIN_VECTORS})"""

UPDATES = f"""
    updates AS (
        SELECT DISTINCT side, vector_id AS id, features, emitted_at, update_id FROM factor_updates
        WHERE side IN ('w', 'h') AND vector_id >= 0 AND {IS_VALID_VECTOR}),
    newest AS (
        SELECT *, count(*) OVER (PARTITION BY side, id) AS n_updates FROM updates
        QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY emitted_at DESC, update_id DESC) = 1),
    merged AS (
        SELECT side, id, coalesce(newest.features, stored.features) AS features, update_id,
               coalesce(n_updates, 0) AS n_updates, stored.features IS NOT NULL AS was_stored
        FROM stored FULL JOIN newest USING (side, id))"""

PARSED_LINES = f"""
    split_lines AS (SELECT *, string_split(line, ',') AS fields FROM rating_lines),
    typed_lines AS (
        SELECT *, {parse_integer("fields[1]")} AS i, {parse_integer("fields[2]")} AS j, {parse_decimal("fields[3]")} AS r
        FROM split_lines),
    classified AS (
        SELECT *, CASE WHEN trim(line, ' ' || chr(9) || chr(13)) = '' THEN 'blank'
                       WHEN len(fields) < 3 THEN 'short'
                       WHEN NOT coalesce(i >= 1 AND j >= 1, false) THEN 'bad_id'
                       WHEN r IS NULL THEN 'bad_rating'
                       ELSE 'ok' END AS status
        FROM typed_lines),
    parsed AS (
        SELECT line_id, file_name, status, if(status = 'ok', i - 1, NULL) AS row_id,
               if(status = 'ok', j - 1, NULL) AS col_id, if(status = 'ok', r, NULL) AS rating
        FROM classified),
    listed_cells AS (
        SELECT row_id, col_id, sum(rating) AS rating_sum, count(*) AS n_obs
        FROM parsed WHERE status = 'ok' GROUP BY row_id, col_id)"""

FILE_VALUES = f"""
    file_fields AS (
        SELECT file_name, 'w' AS side, line_no AS id, generate_subscripts(fields, 1) - 1 AS factor,
               unnest(fields) AS field
        FROM (SELECT *, string_split(line, ',') AS fields FROM w_lines)
        UNION ALL
        SELECT file_name, 'h', first_field + generate_subscripts(fields, 1) - 1, line_no, unnest(fields)
        FROM (SELECT *, string_split(piece, ',') AS fields FROM h_pieces)),
    file_values AS (SELECT file_name, side, id, factor::INT AS factor, {parse_decimal("field")} AS value FROM file_fields)"""

SNAPSHOT_VALUES = f"""{FILE_VALUES},
    paired AS (
        SELECT name.prefix AS prefix, try_cast(name.epoch AS INT) AS epoch
        FROM (SELECT regexp_extract(file_name, '(?s)^(.*)W_(0|[1-9][0-9]*)[.]csv$', ['prefix', 'epoch']) AS name
              FROM (SELECT DISTINCT file_name FROM w_lines))
        WHERE name.epoch <> '' AND name.prefix || 'H_' || name.epoch || '.csv' IN (SELECT file_name FROM h_pieces)),
    counted AS (SELECT * FROM paired QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY epoch) - 1 = epoch),
    snapshot_values AS (
        SELECT prefix, epoch, side, id, factor, value
        FROM (SELECT *, unnest(['w', 'h']) AS side FROM counted) JOIN file_values USING (side)
        WHERE file_name = prefix || upper(side) || '_' || epoch || '.csv')"""
