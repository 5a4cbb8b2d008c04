WITH means AS (
    SELECT co_municipio AS id_municipio, ano, avg(vl_proficiencia_lp) AS mean_score
    FROM ts_aluno
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, previous.mean_score AS previous_mean, this.mean_score - previous_mean AS score_change,
       CASE WHEN previous_mean IS NULL THEN 'no_previous'
            WHEN this.mean_score >= 743 AND previous_mean >= 743 THEN 'stayed_met'
            WHEN this.mean_score >= 743 THEN 'reached'
            WHEN previous_mean >= 743 THEN 'fell'
            ELSE 'stayed_below' END AS movement
FROM means this LEFT JOIN means previous ON previous.id_municipio = this.id_municipio AND previous.ano = this.ano - 1
