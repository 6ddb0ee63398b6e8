WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM panel_lines
), split AS (
  SELECT file_name, line_no, line, l, string_split(l, ';') AS f FROM cleaned
), checked AS (
  SELECT file_name, line_no, line,
         CASE
           WHEN l = '' THEN 'blank'
           WHEN len(f) <> 17 THEN 'field_count'
           WHEN NOT (f[4] IN ('', '\N') OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) OR NOT (f[5] IN ('', '\N') OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) OR NOT (f[6] IN ('', '\N') OR (regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)) OR NOT (f[9] IN ('', '\N') OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL)) OR NOT (f[10] IN ('', '\N') OR (regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL)) OR NOT (f[11] IN ('', '\N') OR (regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL)) OR NOT (f[12] IN ('', '\N') OR (regexp_full_match(f[12], '[+-]?[0-9]+') AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL)) OR NOT (f[13] IN ('', '\N') OR (regexp_full_match(f[13], '[+-]?[0-9]+') AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL)) OR NOT (f[14] IN ('', '\N') OR (regexp_full_match(f[14], '[+-]?[0-9]+') AND TRY_CAST(f[14] AS INTEGER) IS NOT NULL)) OR NOT (f[15] IN ('', '\N') OR (regexp_full_match(f[15], '[+-]?[0-9]+') AND TRY_CAST(f[15] AS INTEGER) IS NOT NULL)) OR NOT (f[16] IN ('', '\N') OR (regexp_full_match(f[16], '[+-]?[0-9]+') AND TRY_CAST(f[16] AS INTEGER) IS NOT NULL)) OR NOT (f[17] IN ('', '\N') OR (regexp_full_match(f[17], '[+-]?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL)) THEN 'bad_int'
           WHEN TRY_CAST(CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN f[8] END AS DATE) IS NULL
             THEN 'bad_date'
         END AS reason
  FROM split WHERE f[1] <> 'regiao'
)
SELECT * FROM checked WHERE reason IS NOT NULL
