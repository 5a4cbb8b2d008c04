WITH shown AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
    WHERE ano = (SELECT max(ano) FROM indicador_historico) AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
)
SELECT (SELECT max(ano) FROM indicador_historico) AS ano, count(DISTINCT id_municipio) AS municipalities,
       coalesce(sum(qtd_alunos_avaliados), 0)::BIGINT AS assessed,
       sum(round_even(proficiencia_media, 0)) / (10 * count(proficiencia_media)) AS mean_rate,
       replace(format('{:,}', assessed), ',', '.') AS assessed_text, printf('%.1f%%', mean_rate) AS mean_rate_text
FROM shown
