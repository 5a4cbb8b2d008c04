WITH listed AS (
    SELECT *, if(isnan(vl_media_lp), NULL, vl_media_lp) AS mean,
           if(isnan(pc_aluno_alfabetizado), NULL, pc_aluno_alfabetizado) AS rate FROM ts_municipio
)
SELECT co_municipio AS id_municipio, count(*) AS row_count, min(src_order) AS kept_src_order,
       count(DISTINCT (no_municipio, sg_uf, mean, rate)) AS variants,
       count(DISTINCT coalesce(mean >= 743, false)) = 2 AS status_differs
FROM listed GROUP BY co_municipio HAVING count(*) > 1
