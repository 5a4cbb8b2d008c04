WITH years AS (
    SELECT ano,
           count(*) - count(DISTINCT [id_municipio]) AS unique_id,
           count(*) - count(status_alfabetizacao) AS status_not_null,
           count(*) - count(*) FILTER (qtd_alunos_avaliados >= 0) AS count_non_negative,
           count(*) - count(*) FILTER (
               status_alfabetizacao IN ('Meta Atingida (≥ 743 pts)', 'Atenção (< 743 pts)', 'Sem Dados')
           ) AS status_allowed
    FROM indicador_historico GROUP BY ano
)
SELECT ano, check_name, violations, violations = 0 AS passed,
       100 * avg(passed::INTEGER) OVER (PARTITION BY ano) AS score, bool_and(passed) OVER (PARTITION BY ano) AS approved
FROM (UNPIVOT years ON COLUMNS(* EXCLUDE ano) INTO NAME check_name VALUE violations)
