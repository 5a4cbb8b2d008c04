WITH rates AS (
    SELECT co_municipio AS id_municipio, ano, 100 * count(*) FILTER (vl_proficiencia_lp >= 743) / count(*) AS rate
    FROM ts_aluno
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
), paces AS (
    SELECT id_municipio, max(ano) AS latest_year, arg_max(rate, ano) AS literacy_rate,
           CASE WHEN count(*) > 1 THEN regr_slope(rate, ano) END AS yearly_gain
    FROM rates GROUP BY id_municipio
), last_targets AS (
    SELECT id_municipio, ano AS target_year, meta FROM metas_municipios WHERE ano IS NOT NULL AND NOT isnan(meta)
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT *,
       CASE WHEN target_year > latest_year THEN (meta - literacy_rate) / (target_year - latest_year) END AS needed_gain,
       round(yearly_gain - needed_gain, 9) >= 0 AS on_track
FROM paces LEFT JOIN last_targets USING (id_municipio)
