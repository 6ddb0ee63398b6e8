WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM panel_lines
), split AS (
  SELECT file_name, line_no, line, l, string_split(l, ';') AS f FROM cleaned
)
SELECT file_name,
       count(*) AS linhas,
       count(CASE WHEN f[1] = 'regiao' THEN 1 END) AS cabecalhos,
       count(CASE WHEN l = '' THEN 1 END) AS vazias,
       count(CASE WHEN f[1] <> 'regiao' AND l <> '' AND len(f) <> 17 THEN 1 END) AS malformadas,
       count(CASE WHEN f[1] <> '\N' AND f[1] <> 'regiao' THEN 1 END) AS carregadas
FROM split
GROUP BY file_name
