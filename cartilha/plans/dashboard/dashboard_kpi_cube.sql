WITH gold AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
)
SELECT ano, sigla_uf, status_alfabetizacao, count(DISTINCT id_municipio) AS municipalities,
       coalesce(sum(qtd_alunos_avaliados), 0)::BIGINT AS assessed,
       sum(round_even(proficiencia_media, 0)) / (10 * count(proficiencia_media)) AS mean_rate
FROM gold WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
GROUP BY ano, CUBE (sigla_uf, status_alfabetizacao)
