SELECT 'ano' AS filter_name, ano::VARCHAR AS option_value, (row_number() OVER (ORDER BY ano DESC))::INTEGER AS position
FROM indicador_historico WHERE ano IS NOT NULL GROUP BY ano
UNION ALL
SELECT 'sigla_uf', sigla_uf, (row_number() OVER (ORDER BY sigla_uf))::INTEGER
FROM indicador_historico WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf
UNION ALL
SELECT 'status_alfabetizacao', status_alfabetizacao, (row_number() OVER (ORDER BY status_alfabetizacao))::INTEGER
FROM indicador_historico WHERE status_alfabetizacao IS NOT NULL GROUP BY status_alfabetizacao
