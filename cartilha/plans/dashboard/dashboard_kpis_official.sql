WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), assessed AS (
    SELECT co_municipio, count(id_aluno) AS students FROM ts_aluno WHERE in_presenca_lp = 1 GROUP BY ALL
)
SELECT count(co_municipio) AS municipalities, coalesce(sum(students), 0)::BIGINT AS assessed,
       avg(if(isnan(pc_aluno_alfabetizado), NULL, pc_aluno_alfabetizado)) AS mean_rate
FROM register LEFT JOIN assessed USING (co_municipio) WHERE sg_uf IS NOT NULL
