WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), present AS (
    SELECT ano, sg_uf, co_municipio, id_aluno, if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS score
    FROM ts_aluno LEFT JOIN register USING (co_municipio)
    WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL
), levels(ano, level, sigla_uf, id_municipio, qtd_alunos_avaliados, mean) AS (
    SELECT ano, 'municipality', sg_uf, co_municipio, count(id_aluno), avg(score) FROM present GROUP BY ALL
    UNION ALL SELECT ano, 'state', sg_uf, NULL, count(id_aluno), avg(score) FROM present GROUP BY ALL
    UNION ALL SELECT ano, 'country', NULL, NULL, count(id_aluno), avg(score) FROM present GROUP BY ALL
)
SELECT * EXCLUDE mean,
       round_even(mean * 100, 0) / 100 AS proficiencia_media,
       CASE WHEN mean >= 743 THEN 'Meta Atingida (≥ 743 pts)'
            WHEN mean < 743 THEN 'Atenção (< 743 pts)'
            ELSE 'Sem Dados' END AS status_alfabetizacao
FROM levels
