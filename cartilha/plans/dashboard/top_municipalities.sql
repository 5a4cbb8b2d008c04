WITH shown AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
    WHERE ano = (SELECT max(ano) FROM indicador_historico) AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL
)
SELECT (row_number() OVER (
           ORDER BY proficiencia_media DESC NULLS LAST, id_municipio, nome_municipio, sigla_uf, status_alfabetizacao
       ))::INTEGER AS position,
       id_municipio, nome_municipio, sigla_uf, proficiencia_media, status_alfabetizacao
FROM shown QUALIFY position <= 15
