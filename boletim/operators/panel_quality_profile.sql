WITH as_text AS (
  SELECT COLUMNS(*)::VARCHAR FROM daily_panel
), cells AS (
  SELECT coluna, valor FROM as_text
  UNPIVOT INCLUDE NULLS (valor FOR coluna IN (
    regiao, estado, municipio, coduf, codmun,
    codRegiaoSaude, nomeRegiaoSaude, data, semanaEpi, populacaoTCU2019,
    casosAcumulado, casosNovos, obitosAcumulado, obitosNovos, Recuperadosnovos,
    emAcompanhamentoNovos, interior_metropolitana
  ))
), typed AS (
  SELECT coluna, valor,
         coluna IN ('regiao', 'estado', 'municipio', 'nomeRegiaoSaude', 'data') AS is_text
  FROM cells
)
SELECT coluna,
       count(*) AS linhas,
       count(*) FILTER (WHERE valor IS NULL) AS nulos,
       count(*) FILTER (WHERE is_text AND valor = '') AS vazios,
       count(*) FILTER (WHERE NOT is_text AND TRY_CAST(valor AS INTEGER) < 0) AS negativos,
       count(*) FILTER (WHERE NOT is_text AND TRY_CAST(valor AS INTEGER) = 0) AS zeros,
       count(DISTINCT valor) AS distintos
FROM typed
GROUP BY coluna
