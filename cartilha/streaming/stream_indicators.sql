WITH summary AS (
    SELECT co_municipio, ano, avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean,
           count(id_aluno) AS students
    FROM avaliacao_eventos WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
)
SELECT co_municipio AS id_municipio, no_municipio AS nome_municipio, sg_uf AS sigla_uf,
       students AS qtd_alunos_avaliados,
       if(isnan(mean), NULL, round_even(mean * 100, 0) / 100) AS proficiencia_media,
       CASE WHEN mean >= 743 AND NOT isnan(mean) THEN 'Meta Atingida (≥ 743 pts)'
            WHEN mean < 743 THEN 'Atenção (< 743 pts)'
            ELSE 'Sem Dados' END AS status_alfabetizacao,
       ano
FROM summary LEFT JOIN ts_municipio USING (co_municipio)
