WITH rows AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao'
), dated AS (SELECT * FROM rows WHERE d IS NOT NULL), latest AS (SELECT max(d) AS top FROM dated)
SELECT coduf, codmun, strftime(max(d), '%Y-%m-%d') AS ultima_data,
       CAST(datediff('day', max(d), (SELECT top FROM latest)) AS INTEGER) AS atraso_dias,
       count(*) AS linhas
FROM dated
GROUP BY coduf, codmun
