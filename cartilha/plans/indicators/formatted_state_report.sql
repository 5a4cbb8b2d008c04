WITH states AS (
    SELECT ano, sigla_uf, coalesce(sum(qtd_alunos_avaliados), 0)::BIGINT AS assessed,
           100 * count(*) FILTER (status_alfabetizacao = 'Meta Atingida (≥ 743 pts)') / count(*) AS met
    FROM indicador_historico WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY ALL
)
SELECT ano, sigla_uf, replace(format('{:,}', assessed), ',', '.') AS assessed_text,
       printf('%.1f%%', met) AS met_text, printf('%.0f%%', met) AS met_whole_text
FROM states
