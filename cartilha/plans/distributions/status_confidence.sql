WITH means AS (
    SELECT co_municipio AS id_municipio, ano, count(*) AS scored, avg(vl_proficiencia_lp) AS mean_score,
           1.96 * stddev_samp(vl_proficiencia_lp) / sqrt(count(*)) AS margin
    FROM ts_aluno
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE margin, mean_score - margin AS ci_low, mean_score + margin AS ci_high,
       CASE WHEN ci_low >= 743 THEN 'above' WHEN ci_high < 743 THEN 'below' ELSE 'unclear' END AS verdict
FROM means
