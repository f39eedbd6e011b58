-- One row per result-set entry, arrays by index and objects by integer key.
SELECT seq, db, lookup_key, kind, CAST(i AS INTEGER) AS pos,
       CAST(json_extract(body, '$[' || i || ']') AS VARCHAR) AS entry
FROM (SELECT *, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
      FROM erp_replies WHERE json_valid(body) AND json_type(body) = 'ARRAY')
UNION ALL
SELECT seq, db, lookup_key, kind, TRY_CAST(k AS INTEGER), CAST(json_extract(body, '$."' || k || '"') AS VARCHAR)
FROM (SELECT *, unnest(json_keys(body)) AS k
      FROM erp_replies WHERE json_valid(body) AND json_type(body) = 'OBJECT')
