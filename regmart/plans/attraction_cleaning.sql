SELECT DISTINCT ON (trim(codmun, ' ')) trim(codmun, ' ') AS id_municipio,
       TRY_CAST(trim(ia, ' ') AS DOUBLE) AS indice_atracao,
       TRY_CAST(trim(ia_q1, ' ') AS DOUBLE) AS indice_atracao_q1,
       TRY_CAST(trim(ia_q2, ' ') AS DOUBLE) AS indice_atracao_q2,
       TRY_CAST(trim(ia_q3, ' ') AS DOUBLE) AS indice_atracao_q3,
       TRY_CAST(trim(ia_q4, ' ') AS DOUBLE) AS indice_atracao_q4,
       TRY_CAST(trim(ia_q5, ' ') AS DOUBLE) AS indice_atracao_q5,
       TRY_CAST(trim(ia_q6, ' ') AS DOUBLE) AS indice_atracao_q6,
       TRY_CAST(trim(ia_q7, ' ') AS DOUBLE) AS indice_atracao_q7,
       TRY_CAST(trim(ia_q8, ' ') AS DOUBLE) AS indice_atracao_q8,
       TRY_CAST(trim(ia_q9, ' ') AS DOUBLE) AS indice_atracao_q9,
       TRY_CAST(trim(ia_q10, ' ') AS DOUBLE) AS indice_atracao_q10
FROM town_attraction
WHERE trim(codmun, ' ') <> '0'
