WITH shown AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
    WHERE ano = (SELECT max(ano) FROM indicador_historico) AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
), states AS (
    SELECT sigla_uf, sum(round_even(proficiencia_media, 0)) / (10 * count(proficiencia_media)) AS taxa_alfabetizacao
    FROM shown GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY taxa_alfabetizacao DESC NULLS LAST, sigla_uf))::INTEGER AS position, * FROM states
