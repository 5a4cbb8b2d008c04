-- Every column but the ingestion time, which differs from run to run.
SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media),
       'STREAMING' AS tipo_ingestao
FROM indicador_historico
