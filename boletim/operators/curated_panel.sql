WITH kept AS (
  SELECT DISTINCT *, coalesce(codmun, coduf) AS code, codmun IS NULL AS above,
         TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d
  FROM daily_panel
  WHERE regiao IS DISTINCT FROM 'regiao' AND (codmun IS NOT NULL OR coduf IS NOT NULL)
    AND (codmun IS NOT NULL OR municipio IS NULL OR municipio = '')
), rows AS (
  SELECT * FROM kept WHERE d IS NOT NULL
), facts AS (
  SELECT code, above, 'regiao' AS fact, regiao AS v, NULL::INTEGER AS i FROM rows
  UNION ALL SELECT code, above, 'estado', estado, NULL FROM rows
  UNION ALL SELECT code, above, 'municipio', municipio, NULL FROM rows
  UNION ALL SELECT code, above, 'nomeRegiaoSaude', nomeRegiaoSaude, NULL FROM rows
  UNION ALL SELECT code, above, 'coduf', NULL, coduf FROM rows
  UNION ALL SELECT code, above, 'codRegiaoSaude', NULL, codRegiaoSaude FROM rows
  UNION ALL SELECT code, above, 'populacao', NULL, CASE WHEN populacaoTCU2019 > 0 THEN populacaoTCU2019 END FROM rows
  UNION ALL SELECT code, above, 'interior', NULL, interior_metropolitana FROM rows
), counted AS (
  SELECT code, above, fact, v, i, count(*) AS n FROM facts WHERE v IS NOT NULL OR i IS NOT NULL GROUP BY ALL
), best AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY code, above, fact ORDER BY n DESC, v, i) = 1
), places AS (
  SELECT code, above,
         max(v) FILTER (fact = 'regiao') AS regiao, max(v) FILTER (fact = 'estado') AS estado,
         max(v) FILTER (fact = 'municipio') AS municipio, max(v) FILTER (fact = 'nomeRegiaoSaude') AS nome,
         max(i) FILTER (fact = 'coduf') AS coduf, max(i) FILTER (fact = 'codRegiaoSaude') AS district,
         max(i) FILTER (fact = 'populacao') AS populacao, max(i) FILTER (fact = 'interior') AS interior
  FROM best GROUP BY code, above
), days AS (
  SELECT code, above, data, d - CAST(dayofweek(d) AS INTEGER) + 3 AS wednesday,
         max(casosAcumulado) AS a, max(casosNovos) AS b, max(obitosAcumulado) AS c, max(obitosNovos) AS e,
         max(Recuperadosnovos) AS f, max(emAcompanhamentoNovos) AS g
  FROM rows GROUP BY code, above, data, d
)
SELECT p.regiao, p.estado, p.municipio, p.coduf, CASE WHEN NOT above THEN code END AS codmun,
       p.district AS codRegiaoSaude, p.nome AS nomeRegiaoSaude, data,
       CAST((dayofyear(wednesday) - 1) // 7 + 1 AS INTEGER) AS semanaEpi, p.populacao AS populacaoTCU2019,
       a AS casosAcumulado, b AS casosNovos, c AS obitosAcumulado, e AS obitosNovos,
       f AS Recuperadosnovos, g AS emAcompanhamentoNovos, p.interior AS interior_metropolitana
FROM days LEFT JOIN places p USING (code, above)
