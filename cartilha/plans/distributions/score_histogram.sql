WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), bands AS (
    SELECT ano, sg_uf AS sigla_uf, greatest(-8, least(7, floor((vl_proficiencia_lp - 743) / 25)))::INTEGER AS band,
           count(*) AS students
    FROM ts_aluno LEFT JOIN register USING (co_municipio)
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND ano IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * students / sum(students) OVER (PARTITION BY ano, sigla_uf) AS share_pct,
       100 * sum(students) OVER (PARTITION BY ano, sigla_uf ORDER BY band)
           / sum(students) OVER (PARTITION BY ano, sigla_uf) AS cumulative_pct
FROM bands
