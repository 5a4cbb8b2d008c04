WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), computed AS (
    SELECT co_municipio, count(*) AS scored, avg(vl_proficiencia_lp) AS computed_mean,
           100 * count(*) FILTER (vl_proficiencia_lp >= 743) / count(*) AS computed_rate
    FROM ts_aluno WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND ano = (SELECT max(ano) FROM ts_aluno)
    GROUP BY ALL
)
SELECT co_municipio AS id_municipio, if(isnan(vl_media_lp), NULL, vl_media_lp) AS published_mean,
       if(isnan(pc_aluno_alfabetizado), NULL, pc_aluno_alfabetizado) AS published_rate, coalesce(scored, 0) AS scored,
       computed_mean, computed_rate,
       CASE WHEN published_mean IS NULL OR computed_mean IS NULL THEN 'incomplete'
            WHEN (published_mean >= 743) = (computed_mean >= 743) THEN 'agree'
            ELSE 'disagree' END AS agreement
FROM register FULL JOIN computed USING (co_municipio) WHERE co_municipio IS NOT NULL
