WITH c AS (
  SELECT *, CAST(round(CAST(CAST(CAST(casosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia
  FROM (SELECT DISTINCT * FROM daily_panel
        WHERE codmun IS NOT NULL AND municipio <> '' AND data = '2020-09-20'
          AND populacaoTCU2019 >= 10000 AND casosAcumulado IS NOT NULL)
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY incidencia DESC, codmun ASC, casosAcumulado DESC)
              AS INTEGER) AS rank, *
  FROM c
)
SELECT rank, codmun, municipio, estado, populacaoTCU2019, casosAcumulado, incidencia
FROM r WHERE rank <= 100
