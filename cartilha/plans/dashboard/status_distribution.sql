WITH statuses AS (
    SELECT status_alfabetizacao AS status, count(*) AS contagem FROM indicador_historico
    WHERE ano = (SELECT max(ano) FROM indicador_historico) AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY contagem DESC, status))::INTEGER AS position, *,
       100 * contagem / sum(contagem) OVER () AS share_pct
FROM statuses
