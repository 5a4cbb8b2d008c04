WITH gold AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
)
SELECT * FROM gold WHERE ano IS NOT NULL AND id_municipio IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_municipio
    ORDER BY ano DESC, nome_municipio, sigla_uf, qtd_alunos_avaliados, proficiencia_media, status_alfabetizacao
) = 1
