WITH latest AS (
    SELECT * FROM indicador_historico WHERE ano = (SELECT max(ano) FROM indicador_historico)
)
SELECT 'default' AS selection, * FROM latest WHERE sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
UNION ALL
SELECT 'cleared', * FROM latest
UNION ALL
SELECT 'picked', * FROM indicador_historico
WHERE ano = 2021 AND sigla_uf IN ('JA', 'OR', 'TB') AND status_alfabetizacao IN ('Atenção (< 743 pts)', 'Sem Dados')
