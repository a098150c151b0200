WITH regions AS (
    SELECT trim(id_municipio, ' ') AS id_municipio, nullif(trim(nome_regiao_metropolitana, ' '), '') AS nome,
           nullif(trim(tipo, ' '), '') AS tipo
    FROM metro_regions
)
SELECT id_municipio, nome AS nome_regiao_metropolitana, tipo
FROM regions
WHERE nome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_municipio
                           ORDER BY CASE WHEN tipo = 'RM' THEN 0 WHEN tipo IS NOT NULL THEN 1 ELSE 2 END, nome) = 1
