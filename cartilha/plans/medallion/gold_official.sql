WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), summary AS (
    SELECT co_municipio, avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean,
           count(id_aluno) AS students
    FROM ts_aluno WHERE in_presenca_lp = 1 GROUP BY ALL
)
SELECT no_municipio AS nome_municipio, co_municipio AS id_municipio, sg_uf AS sigla_uf,
       if(isnan(pc_aluno_alfabetizado), NULL, pc_aluno_alfabetizado) AS taxa_alfabetizacao,
       coalesce(students, 0) AS qtd_alunos_avaliados,
       CASE WHEN if(isnan(vl_media_lp), NULL, vl_media_lp) >= 743 THEN 'Meta Atingida (≥ 743 pts SAEB)'
            ELSE 'Atenção (< 743 pts SAEB)' END AS status_alfabetizacao,
       'Não Informado' AS vulnerabilidade_social
FROM register LEFT JOIN summary USING (co_municipio)
