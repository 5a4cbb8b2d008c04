SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
FROM indicador_historico
