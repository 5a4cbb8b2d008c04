WITH below AS (
    SELECT id_municipio, ano, max(proficiencia_media) AS mean FROM indicador_historico
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND isfinite(proficiencia_media) GROUP BY ALL HAVING mean < 743
), starts AS (
    SELECT id_municipio, ano AS first_year FROM below this
    WHERE NOT EXISTS (FROM below WHERE id_municipio = this.id_municipio AND ano = this.ano - 1)
)
SELECT below.id_municipio, first_year, max(ano) AS last_year, count(*)::INTEGER AS years, min(mean) AS lowest_mean,
       last_year = (SELECT max(ano) FROM indicador_historico) AS ongoing
FROM below ASOF JOIN starts ON below.id_municipio = starts.id_municipio AND ano >= first_year
GROUP BY below.id_municipio, first_year
