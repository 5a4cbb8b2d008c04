-- Every column but the stored size, which depends on the Parquet writer.
WITH assessed AS (
    SELECT count(id_aluno) FROM ts_aluno JOIN ts_municipio USING (co_municipio) WHERE in_presenca_lp = 1
)
SELECT 'bronze' AS layer, 'municipios' AS table_name, count(*) AS row_count, NULL::BIGINT AS assessed FROM ts_municipio
UNION ALL SELECT 'bronze', 'alunos', count(*), NULL FROM ts_aluno
UNION ALL SELECT 'silver', 'dados_integrados', count(*), (FROM assessed) FROM ts_municipio
UNION ALL SELECT 'gold', 'indicador_alfabetizacao', count(*), (FROM assessed) FROM ts_municipio
