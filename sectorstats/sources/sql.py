"""What the source jobs return, stated independently in DuckDB SQL. The tests compare the two."""

_FILTERS = """
    [p.dim || '=' || p.code FOR p IN coalesce(params, []) IF p.dim IS NOT NULL AND p.code IS NOT NULL]
    || ['nace_r2=' || c FOR c IN coalesce(nace_codes, []) IF c IS NOT NULL]"""

DISTINCT_SLICES = f"""
SELECT first(request_id ORDER BY requested_at, request_id) AS request_id, cube_code, comext,
       coalesce(array_to_string(list_sort(list_distinct({_FILTERS})), '&'), '') AS filters,
       count(*) AS n_requests
FROM cube_requests
GROUP BY ALL"""

REQUEST_OUTCOMES = f"""
WITH answers AS (
    SELECT * FROM cube_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1),
deciding AS (
    SELECT r.*, if(a.http_status IN (400, 413) AND a.body ILIKE '%asynchronous%', 2, 1) AS attempt
    FROM cube_requests r LEFT JOIN answers a ON a.request_id = r.request_id AND a.attempt = 1)
SELECT request_id, deciding.cube_code, if(comext, 'comext', 'standard') AS endpoint,
       array_to_string(['format=JSON', 'lang=EN'] || {_FILTERS}, '&') AS query, attempt, response_id,
       CASE WHEN response_id IS NULL THEN 'pending' WHEN http_status = 200 THEN 'landed' ELSE 'failed' END AS outcome
FROM deciding LEFT JOIN answers USING (request_id, attempt)"""

_DOCUMENT_CTES = """
answers AS (
    SELECT DISTINCT response_id, cube_code, received_at, http_status, if(json_valid(body), body, NULL)::JSON AS doc
    FROM cube_responses),
indexes AS (
    SELECT response_id, name, place, json_extract(doc, '$.dimension."' || name || '".category.index') AS index
    FROM (SELECT response_id, doc, unnest(doc ->> '$.id[*]') AS name, generate_subscripts(doc ->> '$.id[*]', 1) AS place
          FROM answers)),
axes AS (
    SELECT response_id, name, place, CASE json_type(index)
        WHEN 'ARRAY' THEN index ->> '$[*]'
        WHEN 'OBJECT' THEN [e[2] FOR e IN list_sort(list_zip((index ->> '$.*')::DOUBLE[], json_keys(index)))]
        END AS codes
    FROM indexes),
shapes AS (
    SELECT response_id, count(*)::INT AS n_dimensions, product(len(codes))::BIGINT AS dense_cells,
           bool_or(codes IS NULL) AS lacks_index, bool_or(name = 'geo') AS has_geo
    FROM axes GROUP BY ALL),
documents AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.id') IS DISTINCT FROM 'ARRAY' THEN 'bad_id'
        WHEN json_type(doc, '$.value') IS DISTINCT FROM 'OBJECT' THEN 'bad_value'
        WHEN lacks_index THEN 'bad_dimension' END AS fault
    FROM answers LEFT JOIN shapes USING (response_id)),
filled AS (
    SELECT response_id, cube_code, received_at, try_cast(key AS BIGINT) AS cell_index, value::DOUBLE AS obs_value
    FROM (SELECT * EXCLUDE (doc), unnest(json_keys(doc, '$.value')) AS key, unnest(doc -> '$.value.*') AS value
          FROM documents WHERE fault IS NULL)
    WHERE json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND regexp_full_match(key, '0|[1-9][0-9]*')
      AND try_cast(key AS BIGINT) < dense_cells)"""

RESPONSE_CLASSIFICATIONS = f"""
WITH {_DOCUMENT_CTES}
SELECT response_id, cube_code, coalesce(fault, if(n IS NULL, 'empty', 'ok')) AS verdict,
       if(fault IS NULL, n_dimensions, NULL) AS n_dimensions, if(fault IS NULL, dense_cells, NULL) AS dense_cells,
       if(fault IS NULL, coalesce(n, 0), NULL) AS filled_cells
FROM documents LEFT JOIN (SELECT response_id, count(*) AS n FROM filled GROUP BY ALL) USING (response_id)"""

DECODED_CELLS = f"""
WITH {_DOCUMENT_CTES},
strides AS (
    SELECT *, len(codes) AS n_codes,
           coalesce(product(len(codes)) OVER (
               PARTITION BY response_id ORDER BY place
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)::BIGINT AS stride,
           name ILIKE '%time%' AND 1 = row_number() OVER (
               PARTITION BY response_id
               ORDER BY lower(name) != 'time', lower(name) != 'time_period', name NOT ILIKE '%time%', place) AS is_time
    FROM axes),
ranked_codes AS (
    SELECT response_id, place, unnest(codes) AS code, generate_subscripts(codes, 1) - 1 AS rank FROM axes),
coordinates AS (
    SELECT filled.*, name, place, is_time, cell_index // stride % n_codes AS rank
    FROM filled JOIN strides USING (response_id))
SELECT response_id, cell_index, cube_code,
       coalesce(string_agg(name || '=' || code, ';' ORDER BY name)
                FILTER (name NOT IN ('nace_r2', 'geo') AND NOT is_time), '') AS dims,
       max(code) FILTER (name = 'nace_r2') AS nace_r2, max(code) FILTER (name = 'geo') AS geo,
       max(code) FILTER (is_time) AS time_period, obs_value
FROM coordinates JOIN ranked_codes USING (response_id, place, rank)
GROUP BY ALL"""

DOCUMENT_LABELS = f"""
WITH {_DOCUMENT_CTES}
SELECT response_id, cube_code, geo, label ->> '$' AS geo_label
FROM (SELECT response_id, cube_code, unnest(json_keys(doc, '$.dimension.geo.category.label')) AS geo,
             unnest(doc -> '$.dimension.geo.category.label.*') AS label
      FROM documents WHERE fault IS NULL AND has_geo)
WHERE json_type(label) = 'VARCHAR'"""

LATEST_CELLS = f"""
SELECT cube_code, dims, nace_r2, geo, time_period,
       last(obs_value ORDER BY received_at, response_id, cell_index) AS obs_value,
       last(response_id ORDER BY received_at, response_id) AS response_id,
       count(DISTINCT response_id) AS n_versions
FROM ({DECODED_CELLS}) JOIN (SELECT DISTINCT response_id, received_at FROM cube_responses) USING (response_id)
GROUP BY cube_code, dims, nace_r2, geo, time_period"""

LATEST_LABELS = f"""
SELECT cube_code, geo, last(geo_label ORDER BY received_at, response_id) AS geo_label
FROM ({DOCUMENT_LABELS}) JOIN (SELECT DISTINCT response_id, received_at FROM cube_responses) USING (response_id)
GROUP BY cube_code, geo"""
