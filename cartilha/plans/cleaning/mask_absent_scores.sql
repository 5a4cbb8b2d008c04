SELECT * EXCLUDE bronze_ts REPLACE (
    CASE WHEN in_presenca_lp = 0 OR isnan(vl_proficiencia_lp) THEN NULL
         ELSE vl_proficiencia_lp END AS vl_proficiencia_lp
)
FROM ts_aluno
