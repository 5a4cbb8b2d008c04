WITH points AS (
    SELECT id_municipio, ano, (SELECT max(ano) + 1 FROM indicador_historico) AS forecast_year,
           avg(proficiencia_media) AS mean
    FROM indicador_historico
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND proficiencia_media BETWEEN 0 AND 1000
    GROUP BY id_municipio, ano
)
SELECT id_municipio, count(*)::INTEGER AS years, forecast_year,
       CASE WHEN years > 1 THEN regr_intercept(mean, ano - forecast_year + 1) END AS fitted_latest,
       CASE WHEN years > 1 THEN regr_intercept(mean, ano - forecast_year) END AS forecast
FROM points GROUP BY id_municipio, forecast_year
