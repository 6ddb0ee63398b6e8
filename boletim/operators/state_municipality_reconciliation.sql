WITH rows AS (SELECT DISTINCT * FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao'),
st AS (
  SELECT coduf, data, sum(casosAcumulado) AS casos_estado, sum(obitosAcumulado) AS obitos_estado
  FROM rows WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76 GROUP BY coduf, data
), mu AS (
  SELECT coduf, data, sum(casosAcumulado) AS cm, sum(obitosAcumulado) AS om, count(*) AS n
  FROM rows WHERE codmun IS NOT NULL GROUP BY coduf, data
), j AS (
  SELECT st.coduf, st.data, st.casos_estado, st.obitos_estado,
         CASE WHEN mu.n IS NULL THEN 0 ELSE mu.cm END AS casos_municipios,
         CASE WHEN mu.n IS NULL THEN 0 ELSE mu.om END AS obitos_municipios,
         coalesce(mu.n, 0) AS linhas_municipios
  FROM st LEFT JOIN mu ON st.coduf = mu.coduf AND st.data = mu.data
)
SELECT coduf, data,
       CAST(casos_estado AS BIGINT) AS casos_estado,
       CAST(casos_municipios AS BIGINT) AS casos_municipios,
       CAST(casos_estado - casos_municipios AS BIGINT) AS dif_casos,
       CAST(obitos_estado AS BIGINT) AS obitos_estado,
       CAST(obitos_municipios AS BIGINT) AS obitos_municipios,
       CAST(obitos_estado - obitos_municipios AS BIGINT) AS dif_obitos,
       CAST(linhas_municipios AS BIGINT) AS linhas_municipios
FROM j
