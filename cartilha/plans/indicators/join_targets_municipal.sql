WITH counts AS (
    SELECT co_municipio AS id_municipio, ano, count(*) AS scored,
           count(*) FILTER (vl_proficiencia_lp >= 743) AS literate
    FROM ts_aluno
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
), targets AS (
    SELECT id_municipio, ano, max(if(isnan(meta), NULL, meta)) AS meta FROM metas_municipios GROUP BY ALL
)
SELECT counts.*, 100 * literate / scored AS literacy_rate, meta, literacy_rate - meta AS gap, gap >= 0 AS target_met
FROM counts LEFT JOIN targets USING (id_municipio, ano)
