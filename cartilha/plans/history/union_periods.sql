WITH summary AS (
    SELECT co_municipio, ano, avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean,
           count(id_aluno) AS students
    FROM ts_aluno WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
)
SELECT * FROM indicador_historico
UNION ALL BY NAME
SELECT co_municipio AS id_municipio, ano, students AS qtd_alunos_avaliados,
       round_even(mean * 100, 0) / 100 AS proficiencia_media,
       CASE WHEN mean >= 743 THEN 'Meta Atingida (≥ 743 pts)'
            WHEN mean < 743 THEN 'Atenção (< 743 pts)'
            ELSE 'Sem Dados' END AS status_alfabetizacao
FROM summary
