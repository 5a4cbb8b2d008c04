WITH used(table_name, id_municipio, ano) AS (
    SELECT 'ts_aluno', co_municipio, ano FROM ts_aluno
    UNION ALL SELECT 'avaliacao_eventos', co_municipio, ano FROM avaliacao_eventos
    UNION ALL SELECT 'metas_municipios', id_municipio, ano FROM metas_municipios
    UNION ALL SELECT 'indicador_historico', id_municipio, ano FROM indicador_historico
)
SELECT table_name, id_municipio, count(*) AS row_count, min(ano) AS first_year, max(ano) AS last_year
FROM used WHERE NOT EXISTS (FROM ts_municipio WHERE co_municipio = id_municipio) GROUP BY ALL
