SELECT caminho, array_to_string(string_split(caminho, '/')[1:2], '/') AS folder,
       octet_length(conteudo) AS size_bytes, size_bytes / 1024 AS size_kb,
       (sum(size_bytes) OVER (PARTITION BY folder))::BIGINT AS folder_bytes
FROM arquivos_brutos
