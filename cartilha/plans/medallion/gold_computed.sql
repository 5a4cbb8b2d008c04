WITH summary AS (
    SELECT co_municipio, avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean,
           count(id_aluno) AS students
    FROM ts_aluno WHERE in_presenca_lp = 1 GROUP BY ALL
)
SELECT co_municipio AS id_municipio, no_municipio AS nome_municipio, sg_uf AS sigla_uf,
       coalesce(students, 0) AS qtd_alunos_avaliados,
       round_even(mean * 100, 0) / 100 AS proficiencia_media,
       CASE WHEN mean >= 743 THEN 'Meta Atingida (≥ 743 pts)'
            WHEN mean < 743 THEN 'Atenção (< 743 pts)'
            ELSE 'Sem Dados' END AS status_alfabetizacao
FROM ts_municipio LEFT JOIN summary USING (co_municipio)
