WITH approved AS (
    SELECT ano FROM indicador_historico GROUP BY ano
    HAVING count(*) = count(DISTINCT [id_municipio])
       AND count(*) = count(*) FILTER (
           qtd_alunos_avaliados >= 0
           AND status_alfabetizacao IN ('Meta Atingida (≥ 743 pts)', 'Atenção (< 743 pts)', 'Sem Dados')
       )
)
SELECT * FROM indicador_historico WHERE ano = (SELECT max(ano) FROM approved)
