WITH r AS (
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_primary_activity_known' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE cnae_principal IS NULL OR cnae_principal NOT IN
         (SELECT codigo FROM codes WHERE entidade = 'cnaes' AND codigo IS NOT NULL)) AS violacoes
FROM est GROUP BY situacao_codigo
) t0
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), occ AS (SELECT situacao_codigo, unnest(cnaes_secundarios_lista) AS c FROM est)
SELECT 'rule_secondary_activity_known' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE c NOT IN (SELECT codigo FROM codes WHERE entidade = 'cnaes' AND codigo IS NOT NULL)) AS violacoes
FROM occ GROUP BY situacao_codigo
) t1
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), occ AS (SELECT situacao_codigo, cnae_principal, unnest(cnaes_secundarios_lista) AS c FROM est)
SELECT 'rule_secondary_not_primary' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE c = cnae_principal) AS violacoes
FROM occ GROUP BY situacao_codigo
) t2
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_secondary_no_repeat' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE len(list_distinct(cnaes_secundarios_lista)) < len(cnaes_secundarios_lista)) AS violacoes
FROM est WHERE len(cnaes_secundarios_lista) > 0 GROUP BY situacao_codigo
) t3
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), mei AS (SELECT DISTINCT cnpj_raiz FROM regime WHERE opcao_mei),
n AS (SELECT cnpj_raiz, count(*) FILTER (WHERE situacao_codigo IS NOT NULL AND situacao_codigo <> 8) AS n FROM est GROUP BY 1),
u AS (SELECT m.cnpj_raiz, coalesce(n.n, 0) AS n FROM mei m LEFT JOIN n USING (cnpj_raiz))
SELECT 'rule_mei_single_establishment' AS regra,
  CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS faixa,
  count(*) AS avaliados, count(*) FILTER (WHERE n > 1) AS violacoes
FROM u GROUP BY 2
) t4
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), mei AS (SELECT DISTINCT cnpj_raiz FROM regime WHERE opcao_mei)
SELECT 'rule_mei_in_simples' AS regra, count(*) AS avaliados,
       count(*) FILTER (WHERE NOT coalesce(f.s, false)) AS violacoes
FROM mei LEFT JOIN regime_flags f USING (cnpj_raiz)
) t5
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), mei AS (SELECT DISTINCT cnpj_raiz FROM regime WHERE opcao_mei)
SELECT 'rule_mei_micro_size' AS regra, c.porte_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE NOT coalesce(c.porte_codigo = 1, false)) AS violacoes
FROM mei JOIN comp c USING (cnpj_raiz) GROUP BY c.porte_codigo
) t6
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), mei AS (SELECT DISTINCT cnpj_raiz FROM regime WHERE opcao_mei)
SELECT 'rule_mei_individual_form' AS regra, c.natureza_juridica_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE NOT coalesce(c.natureza_juridica_codigo = '2135', false)) AS violacoes
FROM mei JOIN comp c USING (cnpj_raiz) GROUP BY c.natureza_juridica_codigo
) t7
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), pairs AS (
  SELECT 'simples' AS regime, dat_opcao_simples AS o, dat_exclusao_simples AS x FROM regime
  UNION ALL SELECT 'mei', dat_opcao_mei, dat_exclusao_mei FROM regime
)
SELECT 'rule_simples_exclusion_after_opt_in' AS regra, regime, count(*) AS avaliados, count(*) FILTER (WHERE x < o) AS violacoes
FROM pairs WHERE o IS NOT NULL AND x IS NOT NULL GROUP BY regime
) t8
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_reason_matches_status' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE (coalesce(situacao_codigo = 2, false) AND coalesce(motivo_situacao_codigo, '00') <> '00')
                           OR (NOT coalesce(situacao_codigo = 2, false) AND coalesce(motivo_situacao_codigo, '00') = '00')) AS violacoes
FROM est GROUP BY situacao_codigo
) t9
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_inactive_has_status_date' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE dat_situacao IS NULL) AS violacoes
FROM est WHERE NOT coalesce(situacao_codigo = 2, false) GROUP BY situacao_codigo
) t10
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_status_after_start' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE dat_situacao < dat_inicio_atividade) AS violacoes
FROM est WHERE dat_situacao IS NOT NULL AND dat_inicio_atividade IS NOT NULL GROUP BY situacao_codigo
) t11
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), v AS (
  SELECT 'dat_inicio_atividade' AS campo, dat_inicio_atividade AS d FROM est
  UNION ALL SELECT 'dat_situacao', dat_situacao FROM est
  UNION ALL SELECT 'dat_situacao_especial', dat_situacao_especial FROM est
  UNION ALL SELECT 'dat_opcao_simples', dat_opcao_simples FROM regime
  UNION ALL SELECT 'dat_opcao_mei', dat_opcao_mei FROM regime
)
SELECT 'rule_no_future_dates' AS regra, campo, count(*) AS avaliados,
  count(*) FILTER (WHERE CASE WHEN campo IN ('dat_opcao_simples', 'dat_opcao_mei')
                              THEN d > make_date(year((SELECT d FROM asof_date)) + 1, 1, 1)
                              ELSE d > (SELECT d FROM asof_date) + INTERVAL 1 DAY END) AS violacoes
FROM v WHERE d IS NOT NULL GROUP BY campo
) t12
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), closed AS (SELECT DISTINCT cnpj_raiz FROM est WHERE matriz_filial_codigo = 1 AND situacao_codigo = 8)
SELECT 'rule_closed_head_office_branches' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE NOT coalesce(situacao_codigo IN (8, 1), false)) AS violacoes
FROM est WHERE matriz_filial_codigo = 2 AND cnpj_raiz IN (SELECT cnpj_raiz FROM closed)
GROUP BY situacao_codigo
) t13
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_special_status_dated' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE (situacao_especial IS NULL) <> (dat_situacao_especial IS NULL)) AS violacoes
FROM est GROUP BY situacao_codigo
) t14
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), r AS (SELECT cnpj_raiz, count(*) FILTER (WHERE matriz_filial_codigo = 1) AS n FROM est GROUP BY cnpj_raiz)
SELECT 'rule_one_head_office' AS regra, CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' ELSE '2+' END AS matrizes,
       count(*) AS avaliados, count(*) FILTER (WHERE n <> 1) AS violacoes
FROM r GROUP BY ALL
) t15
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), w AS (SELECT situacao_codigo, cnpj_completo, coalesce(regexp_full_match(cnpj_completo, '[0-9A-Z]{14}'), false) AS fmt,
          ((ascii(substr(cnpj_completo, 1, 1)) - 48) * 5 + (ascii(substr(cnpj_completo, 2, 1)) - 48) * 4 + (ascii(substr(cnpj_completo, 3, 1)) - 48) * 3 + (ascii(substr(cnpj_completo, 4, 1)) - 48) * 2 + (ascii(substr(cnpj_completo, 5, 1)) - 48) * 9 + (ascii(substr(cnpj_completo, 6, 1)) - 48) * 8 + (ascii(substr(cnpj_completo, 7, 1)) - 48) * 7 + (ascii(substr(cnpj_completo, 8, 1)) - 48) * 6 + (ascii(substr(cnpj_completo, 9, 1)) - 48) * 5 + (ascii(substr(cnpj_completo, 10, 1)) - 48) * 4 + (ascii(substr(cnpj_completo, 11, 1)) - 48) * 3 + (ascii(substr(cnpj_completo, 12, 1)) - 48) * 2) % 11 AS r1, ((ascii(substr(cnpj_completo, 1, 1)) - 48) * 6 + (ascii(substr(cnpj_completo, 2, 1)) - 48) * 5 + (ascii(substr(cnpj_completo, 3, 1)) - 48) * 4 + (ascii(substr(cnpj_completo, 4, 1)) - 48) * 3 + (ascii(substr(cnpj_completo, 5, 1)) - 48) * 2 + (ascii(substr(cnpj_completo, 6, 1)) - 48) * 9 + (ascii(substr(cnpj_completo, 7, 1)) - 48) * 8 + (ascii(substr(cnpj_completo, 8, 1)) - 48) * 7 + (ascii(substr(cnpj_completo, 9, 1)) - 48) * 6 + (ascii(substr(cnpj_completo, 10, 1)) - 48) * 5 + (ascii(substr(cnpj_completo, 11, 1)) - 48) * 4 + (ascii(substr(cnpj_completo, 12, 1)) - 48) * 3 + (ascii(substr(cnpj_completo, 13, 1)) - 48) * 2) % 11 AS r2 FROM est)
SELECT 'rule_valid_check_digits' AS regra, situacao_codigo, count(*) AS avaliados,
  count(*) FILTER (WHERE NOT fmt OR ascii(substr(cnpj_completo, 13, 1)) - 48 <> CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END
                   OR ascii(substr(cnpj_completo, 14, 1)) - 48 <> CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END) AS violacoes
FROM w GROUP BY situacao_codigo
) t16
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_establishment_has_company' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE cnpj_raiz NOT IN (SELECT cnpj_raiz FROM comp)) AS violacoes
FROM est GROUP BY situacao_codigo
) t17
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_town_known' AS regra, situacao_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE municipio_rfb_codigo IS NULL OR municipio_rfb_codigo NOT IN
         (SELECT codigo FROM codes WHERE entidade = 'municipios' AND codigo IS NOT NULL)) AS violacoes
FROM est GROUP BY situacao_codigo
) t18
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_public_body_form' AS regra, substr(natureza_juridica_codigo, 1, 1) AS grupo_natureza, natureza_juridica_codigo,
  count(*) AS avaliados,
  count(*) FILTER (WHERE (ente_federativo IS NOT NULL) <> coalesce(starts_with(natureza_juridica_codigo, '1'), false)) AS violacoes
FROM comp GROUP BY ALL
) t19
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_capital_non_negative' AS regra, porte_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE capital_social < 0) AS violacoes
FROM comp WHERE capital_social IS NOT NULL GROUP BY porte_codigo
) t20
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_tax_regime_grain' AS regra, count(*) AS avaliados, count(*) - count(DISTINCT cnpj_raiz) AS violacoes
FROM regime
) t21
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), popy AS (SELECT max(CAST(ano AS INTEGER)) AS y FROM town_population),
pop2 AS (SELECT id_municipio, max(CAST(populacao AS BIGINT)) AS populacao FROM town_population
         WHERE CAST(ano AS INTEGER) = (SELECT y FROM popy) GROUP BY id_municipio),
gdpy AS (SELECT max(CAST(ano AS INTEGER)) AS y FROM town_gdp),
gdp2 AS (SELECT id_municipio, max(CAST(pib AS DOUBLE)) AS pib FROM town_gdp
         WHERE CAST(ano AS INTEGER) = (SELECT y FROM gdpy) GROUP BY id_municipio),
cen AS (SELECT id_municipio, CAST(populacao AS BIGINT) AS p, CAST(domicilios AS BIGINT) AS d,
               CAST(area AS DOUBLE) AS a FROM town_census),
tdim AS (
  SELECT CAST(nullif(trim(t.id_municipio, ' '), '') AS INTEGER) AS sk_municipio, nullif(trim(t.id_municipio, ' '), '') AS id_municipio_ibge,
    (CASE WHEN length(nullif(trim(t.id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(t.id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(t.id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb, nullif(trim(t.nome, ' '), '') AS nome_municipio, nullif(trim(t.sigla_uf, ' '), '') AS sigla_uf,
    nullif(trim(t.nome_uf, ' '), '') AS nome_uf, nullif(trim(t.nome_regiao, ' '), '') AS nome_regiao,
    nullif(trim(t.id_mesorregiao, ' '), '') AS id_mesorregiao, nullif(trim(t.nome_mesorregiao, ' '), '') AS nome_mesorregiao,
    nullif(trim(t.id_microrregiao, ' '), '') AS id_microrregiao, nullif(trim(t.nome_microrregiao, ' '), '') AS nome_microrregiao,
    nullif(trim(t.id_regiao_intermediaria, ' '), '') AS id_regiao_intermediaria,
    nullif(trim(t.nome_regiao_intermediaria, ' '), '') AS nome_regiao_intermediaria,
    nullif(trim(t.id_regiao_imediata, ' '), '') AS id_regiao_imediata, nullif(trim(t.nome_regiao_imediata, ' '), '') AS nome_regiao_imediata,
    TRY_CAST(nullif(regexp_extract(t.centroide, '^\s*POINT\s*\(\s*(-?[0-9.]+)\s+(-?[0-9.]+)\s*\)\s*$', 2), '') AS DOUBLE) AS latitude,
    TRY_CAST(nullif(regexp_extract(t.centroide, '^\s*POINT\s*\(\s*(-?[0-9.]+)\s+(-?[0-9.]+)\s*\)\s*$', 1), '') AS DOUBLE) AS longitude,
    (SELECT y FROM popy) AS ano_populacao, p.populacao, (SELECT y FROM gdpy) AS ano_pib, g.pib,
    c.p AS populacao_censo_2022, c.d AS domicilios_2022, c.a AS area_km2,
    CASE WHEN c.a <> 0 THEN round(c.p / c.a, 2) END AS densidade_hab_km2,
    coalesce(nullif(trim(t.nome_regiao_metropolitana, ' '), ''), 'NÃO PERTENCE') AS nome_regiao_metropolitana
  FROM town_lookup t
  LEFT JOIN pop2 p ON p.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN gdp2 g ON g.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN cen c ON c.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  UNION ALL
  SELECT -1, '-1', '-1', 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1',
    'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, 'NÃO INFORMADO'
)
, dyn AS (
  SELECT DISTINCT year(dat_inicio_atividade) AS ano, sk_cnae, sk_municipio FROM fact_wide WHERE sk_data_inicio_atividade > 0
  UNION SELECT DISTINCT year(dat_situacao), sk_cnae, sk_municipio FROM fact_wide WHERE NOT eh_ativa AND sk_data_situacao > 0
),
sv AS (SELECT DISTINCT year(f.dat_inicio_atividade), f.sk_cnae, f.sk_porte, t.sigla_uf
       FROM fact_wide f LEFT JOIN tdim t ON t.sk_municipio = f.sk_municipio WHERE f.sk_data_inicio_atividade > 0)
SELECT 'rule_mart_grain' AS regra, 'establishment_aggregates' AS tabela, count(*) AS avaliados, 0::BIGINT AS violacoes FROM aggregates
UNION ALL SELECT 'rule_mart_grain', 'market_dynamics', count(*), 0 FROM dyn
UNION ALL SELECT 'rule_mart_grain', 'cohort_survival', count(*), 0 FROM sv
) t22
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_source_grain' AS regra, 'registry_establishments' AS tabela, count(*) AS avaliados,
  count(*) - count(DISTINCT ((CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END))) AS violacoes
FROM est_raw
UNION ALL SELECT 'rule_source_grain', 'registry_companies', count(*), count(*) - count(DISTINCT (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END)) FROM comp_raw
UNION ALL SELECT 'rule_source_grain', 'registry_code_lists', count(*), count(*) - count(DISTINCT (entidade, codigo)) FROM codes
UNION ALL SELECT 'rule_source_grain', 'town_lookup', count(*), count(*) - count(DISTINCT id_municipio) FROM town_lookup
UNION ALL SELECT 'rule_source_grain', 'activity_hierarchy', count(*), count(*) - count(DISTINCT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END)) FROM activity_hierarchy
UNION ALL SELECT 'rule_source_grain', 'town_population', count(*), count(*) - count(DISTINCT (ano, id_municipio)) FROM town_population
UNION ALL SELECT 'rule_source_grain', 'town_census', count(*), count(*) - count(DISTINCT id_municipio) FROM town_census
) t23
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_simples_opt_in_after_2007' AS regra, count(*) AS avaliados,
       count(*) FILTER (WHERE dat_opcao_simples < DATE '2007-07-01') AS violacoes
FROM regime WHERE dat_opcao_simples IS NOT NULL
) t24
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
)
SELECT 'rule_mei_opt_in_after_2009' AS regra, count(*) AS avaliados,
       count(*) FILTER (WHERE dat_opcao_mei < DATE '2009-07-01') AS violacoes
FROM regime WHERE dat_opcao_mei IS NOT NULL
) t25
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), ho AS (
  SELECT cnpj_raiz, count(*) FILTER (WHERE matriz_filial_codigo = 1) AS n,
    max(situacao_codigo) FILTER (WHERE matriz_filial_codigo = 1) AS s, max(dat_situacao) FILTER (WHERE matriz_filial_codigo = 1) AS d
  FROM est GROUP BY 1
), okho AS (SELECT * FROM ho WHERE n = 1 AND s IN (1, 4, 8) AND d IS NOT NULL)
SELECT 'rule_branch_not_after_head_office_end' AS regra, h.s AS situacao_matriz, count(*) AS avaliados,
       count(*) FILTER (WHERE e.dat_inicio_atividade > h.d) AS violacoes
FROM est e JOIN okho h USING (cnpj_raiz)
WHERE e.matriz_filial_codigo = 2 AND e.dat_inicio_atividade IS NOT NULL GROUP BY h.s
) t26
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), ho AS (
  SELECT cnpj_raiz, count(*) FILTER (WHERE matriz_filial_codigo = 1) AS n,
    max(dat_inicio_atividade) FILTER (WHERE matriz_filial_codigo = 1) AS i
  FROM est GROUP BY 1
), okho AS (SELECT * FROM ho WHERE n = 1 AND i IS NOT NULL),
pairs AS (
  SELECT cnpj_raiz, 'simples' AS regime, dat_opcao_simples AS o FROM regime
  UNION ALL SELECT cnpj_raiz, 'mei', dat_opcao_mei FROM regime
)
SELECT 'rule_opt_in_after_start' AS regra, regime, count(*) AS avaliados, count(*) FILTER (WHERE o < h.i) AS violacoes
FROM pairs JOIN okho h USING (cnpj_raiz) WHERE o IS NOT NULL GROUP BY regime
) t27
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), mei AS (SELECT DISTINCT cnpj_raiz FROM regime WHERE opcao_mei)
SELECT 'rule_mei_not_partnership' AS regra, c.natureza_juridica_codigo, count(*) AS avaliados,
       count(*) FILTER (WHERE c.natureza_juridica_codigo IN ('2038', '2046', '2054', '2062', '2070', '2089', '2097',
         '2127', '2232', '2240', '2259', '2267', '2321')) AS violacoes
FROM mei JOIN comp c USING (cnpj_raiz) GROUP BY c.natureza_juridica_codigo
) t28
UNION ALL
SELECT regra, avaliados, violacoes FROM (
WITH
params AS (SELECT max(_mes_referencia) AS m FROM registry_establishments),
asof_date AS (
  SELECT max(_data_referencia) AS d FROM registry_establishments
  WHERE _mes_referencia = (SELECT m FROM params)
),
est_raw AS (SELECT * FROM registry_establishments WHERE _mes_referencia = (SELECT m FROM params)),
clean_est AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) AS cnpj_ordem,
    (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_dv,
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) || (CASE WHEN length(nullif(trim(cnpj_ordem, ' '), '')) >= 4 THEN nullif(trim(cnpj_ordem, ' '), '') ELSE lpad(nullif(trim(cnpj_ordem, ' '), ''), 4, '0') END) || (CASE WHEN length(nullif(trim(cnpj_dv, ' '), '')) >= 2 THEN nullif(trim(cnpj_dv, ' '), '') ELSE lpad(nullif(trim(cnpj_dv, ' '), ''), 2, '0') END) AS cnpj_completo,
    (CASE WHEN regexp_full_match(nullif(trim(ind_matriz_filial, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(ind_matriz_filial, ' '), '') AS INTEGER) END) AS matriz_filial_codigo,
    nullif(trim(nome_fantasia, ' '), '') AS nome_fantasia,
    (CASE WHEN regexp_full_match(nullif(trim(situacao, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(situacao, ' '), '') AS INTEGER) END) AS situacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_situacao, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_situacao, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao,
    (CASE WHEN length(nullif(trim(mot_situacao, ' '), '')) >= 2 THEN nullif(trim(mot_situacao, ' '), '') ELSE lpad(nullif(trim(mot_situacao, ' '), ''), 2, '0') END) AS motivo_situacao_codigo,
    nullif(trim(cidade_exterior, ' '), '') AS cidade_exterior,
    (CASE WHEN length(nullif(trim(pais, ' '), '')) >= 3 THEN nullif(trim(pais, ' '), '') ELSE lpad(nullif(trim(pais, ' '), ''), 3, '0') END) AS pais_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(dat_inicio_atividade, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_inicio_atividade, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_inicio_atividade,
    (CASE WHEN length(nullif(trim(cnae_principal, ' '), '')) >= 7 THEN nullif(trim(cnae_principal, ' '), '') ELSE lpad(nullif(trim(cnae_principal, ' '), ''), 7, '0') END) AS cnae_principal,
    nullif(trim(cnaes_secundarios, ' '), '') AS cnaes_secundarios,
    (CASE WHEN nullif(trim(cnaes_secundarios, ' '), '') IS NULL THEN []::VARCHAR[] ELSE list_transform(list_filter(string_split(nullif(trim(cnaes_secundarios, ' '), ''), ','), lambda e: nullif(trim(e, ' '), '') IS NOT NULL), lambda e: (CASE WHEN length(nullif(trim(e, ' '), '')) >= 7 THEN nullif(trim(e, ' '), '') ELSE lpad(nullif(trim(e, ' '), ''), 7, '0') END)) END) AS cnaes_secundarios_lista,
    nullif(trim(tip_logradouro, ' '), '') AS tipo_logradouro,
    nullif(trim(logradouro, ' '), '') AS logradouro,
    nullif(trim(num_logradouro, ' '), '') AS numero,
    nullif(trim(compl_logradouro, ' '), '') AS complemento,
    nullif(trim(bairro, ' '), '') AS bairro,
    nullif(trim(cep, ' '), '') AS cep,
    nullif(trim(uf, ' '), '') AS uf,
    (CASE WHEN length(nullif(trim(municipio, ' '), '')) >= 4 THEN nullif(trim(municipio, ' '), '') ELSE lpad(nullif(trim(municipio, ' '), ''), 4, '0') END) AS municipio_rfb_codigo,
    nullif(trim(sit_especial, ' '), '') AS situacao_especial,
    (CASE WHEN regexp_full_match(nullif(trim(dat_sit_especial, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_sit_especial, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_situacao_especial,
    _mes_referencia AS mes_referencia,
    _data_referencia AS data_referencia
  FROM est_raw
),
est AS (SELECT DISTINCT * FROM clean_est),
comp_raw AS (SELECT * FROM registry_companies WHERE _mes_referencia = (SELECT m FROM params)),
comp_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY (nullif(trim(razao_social, ' '), '') IS NULL),
             ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0),
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn,
    (nullif(trim(razao_social, ' '), '') IS NULL) AS k0,
    ((CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(nullif(trim(natureza_jur, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(natureza_jur, ' '), '') AS INTEGER) END) = 0) AS k1
  FROM comp_raw
),
comp AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    nullif(trim(razao_social, ' '), '') AS razao_social,
    (CASE WHEN length(nullif(trim(natureza_jur, ' '), '')) >= 4 THEN nullif(trim(natureza_jur, ' '), '') ELSE lpad(nullif(trim(natureza_jur, ' '), ''), 4, '0') END) AS natureza_juridica_codigo,
    (CASE WHEN length(nullif(trim(qualificacao_resp, ' '), '')) >= 2 THEN nullif(trim(qualificacao_resp, ' '), '') ELSE lpad(nullif(trim(qualificacao_resp, ' '), ''), 2, '0') END) AS qualificacao_codigo,
    (CASE WHEN regexp_full_match(nullif(trim(capital_soc, ' '), ''), '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(nullif(trim(capital_soc, ' '), ''), ',', '.') AS DECIMAL(18,2)) END) AS capital_social,
    (CASE WHEN regexp_full_match(nullif(trim(porte, ' '), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(porte, ' '), '') AS INTEGER) END) AS porte_codigo,
    nullif(trim(ente_fed_resp, ' '), '') AS ente_federativo,
    _mes_referencia AS mes_referencia,
    k0, k1, natureza_jur AS r_nat, razao_social AS r_razao, capital_soc AS r_cap, porte AS r_porte,
    qualificacao_resp AS r_qual, ente_fed_resp AS r_ente, cnpj_raiz AS r_raiz
  FROM comp_pick WHERE rn = 1
),
comp_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY k0, k1, r_nat NULLS LAST,
      r_razao NULLS LAST, r_cap NULLS LAST, r_porte NULLS LAST, r_qual NULLS LAST, r_ente NULLS LAST,
      r_raiz) AS rn2
    FROM comp) WHERE rn2 = 1
),
regime AS (
  SELECT
    (CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '') ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS cnpj_raiz,
    (CASE WHEN nullif(trim(opcao_simples, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_simples, ' '), '') = 'N' THEN false END) AS opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_simples,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_simples, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_simples, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_simples,
    (CASE WHEN nullif(trim(opcao_mei, ' '), '') = 'S' THEN true WHEN nullif(trim(opcao_mei, ' '), '') = 'N' THEN false END) AS opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_opcao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_opcao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_opcao_mei,
    (CASE WHEN regexp_full_match(nullif(trim(dat_exclusao_mei, ' '), ''), '[0-9]{8}') THEN TRY_CAST(try_strptime(nullif(trim(dat_exclusao_mei, ' '), ''), '%Y%m%d') AS DATE) END) AS dat_exclusao_mei
  FROM registry_tax_regime WHERE _mes_referencia = (SELECT m FROM params)
),
regime_flags AS (
  SELECT cnpj_raiz, bool_or(opcao_simples) AS s, bool_or(opcao_mei) AS mei FROM regime GROUP BY cnpj_raiz
),
codes AS (
  SELECT entidade, (CASE WHEN (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) IS NULL THEN nullif(trim(codigo, ' '), '') WHEN length(nullif(trim(codigo, ' '), '')) >= (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END) THEN nullif(trim(codigo, ' '), '') ELSE lpad(nullif(trim(codigo, ' '), ''), (CASE entidade WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'motivos' THEN 2 WHEN 'qualificacoes' THEN 2 WHEN 'paises' THEN 3 END), '0') END) AS codigo, nullif(trim(descricao, ' '), '') AS descricao
  FROM registry_code_lists
  WHERE _mes_referencia = (SELECT max(_mes_referencia) FROM registry_code_lists)
),
nat AS (SELECT codigo, descricao FROM codes WHERE entidade = 'naturezas'),
act AS (
  SELECT (CASE WHEN length(nullif(trim(subclasse, ' '), '')) >= 7 THEN nullif(trim(subclasse, ' '), '') ELSE lpad(nullif(trim(subclasse, ' '), ''), 7, '0') END) AS codigo_subclasse, nullif(trim(descricao_subclasse, ' '), '') AS descricao_subclasse,
         (CASE WHEN length(nullif(trim(classe, ' '), '')) >= 5 THEN nullif(trim(classe, ' '), '') ELSE lpad(nullif(trim(classe, ' '), ''), 5, '0') END) AS codigo_classe, nullif(trim(descricao_classe, ' '), '') AS descricao_classe,
         (CASE WHEN length(nullif(trim(grupo, ' '), '')) >= 3 THEN nullif(trim(grupo, ' '), '') ELSE lpad(nullif(trim(grupo, ' '), ''), 3, '0') END) AS codigo_grupo, nullif(trim(descricao_grupo, ' '), '') AS descricao_grupo,
         (CASE WHEN length(nullif(trim(divisao, ' '), '')) >= 2 THEN nullif(trim(divisao, ' '), '') ELSE lpad(nullif(trim(divisao, ' '), ''), 2, '0') END) AS codigo_divisao, nullif(trim(descricao_divisao, ' '), '') AS descricao_divisao,
         nullif(trim(secao, ' '), '') AS codigo_secao, nullif(trim(descricao_secao, ' '), '') AS descricao_secao
  FROM activity_hierarchy
),
towns AS (
  SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, (CASE WHEN length(nullif(trim(id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb,
         nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS sigla_uf, nullif(trim(nome_regiao, ' '), '') AS nome_regiao,
         nullif(trim(nome_microrregiao, ' '), '') AS nome_microrregiao, nullif(trim(nome_mesorregiao, ' '), '') AS nome_mesorregiao
  FROM town_lookup
),
town_code AS (SELECT codigo_rfb, min(id_municipio) AS id_municipio_ibge FROM towns GROUP BY codigo_rfb),
enriched AS (
  SELECT e.*, t.id_municipio_ibge, c.razao_social, c.natureza_juridica_codigo, c.porte_codigo,
         c.capital_social,
         coalesce(r.s, false) AS opcao_simples, coalesce(r.mei, false) AS opcao_mei,
         c.cnpj_raiz IS NOT NULL AS tem_empresa,
         coalesce(c.natureza_juridica_codigo IN (SELECT codigo FROM nat WHERE codigo IS NOT NULL), false) AS tem_natureza,
         coalesce(e.cnae_principal IN (SELECT codigo_subclasse FROM act), false) AS tem_cnae_bd,
         t.id_municipio_ibge IS NOT NULL AS tem_municipio_bd
  FROM est e
  LEFT JOIN comp_one c ON c.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN regime_flags r ON r.cnpj_raiz = e.cnpj_raiz
  LEFT JOIN town_code t ON t.codigo_rfb = e.municipio_rfb_codigo
),
fact_wide AS (
  SELECT
    cnpj_completo,
    coalesce(TRY_CAST(id_municipio_ibge AS INTEGER), -1) AS sk_municipio,
    CASE WHEN tem_cnae_bd THEN TRY_CAST(cnae_principal AS INTEGER) ELSE -1 END AS sk_cnae,
    coalesce(CASE WHEN tem_natureza THEN TRY_CAST(natureza_juridica_codigo AS INTEGER) END, -1) AS sk_natureza_juridica,
    CASE WHEN porte_codigo IN (0, 1, 3, 5) THEN porte_codigo ELSE -1 END AS sk_porte,
    CASE WHEN situacao_codigo IN (1, 2, 3, 4, 8) THEN situacao_codigo ELSE -1 END AS sk_situacao_cadastral,
    (CASE WHEN dat_inicio_atividade IS NULL THEN -1 WHEN dat_inicio_atividade < DATE '1900-01-01' THEN -2 ELSE year(dat_inicio_atividade) * 10000 + month(dat_inicio_atividade) * 100 + day(dat_inicio_atividade) END) AS sk_data_inicio_atividade,
    (CASE WHEN dat_situacao IS NULL THEN -1 WHEN dat_situacao < DATE '1900-01-01' THEN -2 ELSE year(dat_situacao) * 10000 + month(dat_situacao) * 100 + day(dat_situacao) END) AS sk_data_situacao,
    CASE WHEN situacao_codigo = 2
      THEN round(datediff('day', dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_anos,
    opcao_simples, opcao_mei, capital_social,
    coalesce(matriz_filial_codigo = 1, false) AS eh_matriz,
    coalesce(situacao_codigo = 2, false) AS eh_ativa,
    cnpj_raiz, cnae_principal, situacao_codigo, dat_inicio_atividade, dat_situacao, cnaes_secundarios_lista,
    nome_fantasia, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_completo ORDER BY data_referencia NULLS LAST) AS rn
        FROM enriched) WHERE rn = 1
),
fact AS (
  SELECT cnpj_completo, sk_municipio, sk_cnae, sk_natureza_juridica, sk_porte, sk_situacao_cadastral,
         sk_data_inicio_atividade, sk_data_situacao, idade_anos, opcao_simples, opcao_mei, capital_social,
         eh_matriz, eh_ativa
  FROM fact_wide
),
flat AS (
  SELECT
    e.cnpj_raiz, e.cnpj_completo,
    regexp_replace(regexp_replace(replace(replace(upper(coalesce(e.nome_fantasia, c.razao_social)), 'ß', 'SS'), 'ẞ', 'SS'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
    replace(replace(upper(n.descricao), 'ß', 'SS'), 'ẞ', 'SS') AS natureza_juridica,
    CASE c.porte_codigo WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
    e.cnae_principal,
    replace(replace(upper(a.descricao_subclasse), 'ß', 'SS'), 'ẞ', 'SS') AS desc_cnae_principal,
    replace(replace(upper(a.descricao_grupo), 'ß', 'SS'), 'ẞ', 'SS') AS grupo_cnae_principal,
    e.cnaes_secundarios,
    replace(replace(upper(t.nome), 'ß', 'SS'), 'ẞ', 'SS') AS municipio,
    replace(replace(upper(t.nome_microrregiao), 'ß', 'SS'), 'ẞ', 'SS') AS microrregiao_municipio,
    replace(replace(upper(t.nome_mesorregiao), 'ß', 'SS'), 'ẞ', 'SS') AS mesorregiao_municipio,
    replace(replace(upper(t.sigla_uf), 'ß', 'SS'), 'ẞ', 'SS') AS uf,
    CASE WHEN e.situacao_codigo = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
    CASE WHEN e.situacao_codigo = 2
      THEN round(datediff('day', e.dat_inicio_atividade, (SELECT d FROM asof_date)) / 365.25, 1) END AS idade_atual
  FROM est e
  JOIN comp c ON c.cnpj_raiz = e.cnpj_raiz
  JOIN nat n ON n.codigo = c.natureza_juridica_codigo
  JOIN act a ON a.codigo_subclasse = e.cnae_principal
  JOIN towns t ON t.codigo_rfb = e.municipio_rfb_codigo
),
aggregates AS (
  SELECT municipio, microrregiao_municipio, mesorregiao_municipio, uf, cnae_principal, desc_cnae_principal,
         grupo_cnae_principal, natureza_juridica, porte, situacao,
         count(*) AS qtd_empresas, avg(idade_atual) AS media_idade
  FROM flat
  GROUP BY ALL
),
pop AS (
  SELECT id_municipio, max(TRY_CAST(populacao AS BIGINT)) AS populacao
  FROM town_population
  WHERE TRY_CAST(ano AS INTEGER) = (SELECT max(TRY_CAST(ano AS INTEGER)) FROM town_population)
  GROUP BY id_municipio
),
dim_town AS (
  SELECT TRY_CAST(t.id_municipio AS INTEGER) AS sk_municipio, t.nome AS municipio, t.sigla_uf AS uf,
         t.nome_regiao, p.populacao
  FROM towns t LEFT JOIN pop p ON p.id_municipio = t.id_municipio
  UNION ALL
  SELECT -1, 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', NULL
),
dim_act AS (
  SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_subclasse, descricao_subclasse, codigo_secao
  FROM act
  UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1'
), popy AS (SELECT max(CAST(ano AS INTEGER)) AS y FROM town_population),
pop2 AS (SELECT id_municipio, max(CAST(populacao AS BIGINT)) AS populacao FROM town_population
         WHERE CAST(ano AS INTEGER) = (SELECT y FROM popy) GROUP BY id_municipio),
gdpy AS (SELECT max(CAST(ano AS INTEGER)) AS y FROM town_gdp),
gdp2 AS (SELECT id_municipio, max(CAST(pib AS DOUBLE)) AS pib FROM town_gdp
         WHERE CAST(ano AS INTEGER) = (SELECT y FROM gdpy) GROUP BY id_municipio),
cen AS (SELECT id_municipio, CAST(populacao AS BIGINT) AS p, CAST(domicilios AS BIGINT) AS d,
               CAST(area AS DOUBLE) AS a FROM town_census),
tdim AS (
  SELECT CAST(nullif(trim(t.id_municipio, ' '), '') AS INTEGER) AS sk_municipio, nullif(trim(t.id_municipio, ' '), '') AS id_municipio_ibge,
    (CASE WHEN length(nullif(trim(t.id_municipio_rf, ' '), '')) >= 4 THEN nullif(trim(t.id_municipio_rf, ' '), '') ELSE lpad(nullif(trim(t.id_municipio_rf, ' '), ''), 4, '0') END) AS codigo_rfb, nullif(trim(t.nome, ' '), '') AS nome_municipio, nullif(trim(t.sigla_uf, ' '), '') AS sigla_uf,
    nullif(trim(t.nome_uf, ' '), '') AS nome_uf, nullif(trim(t.nome_regiao, ' '), '') AS nome_regiao,
    nullif(trim(t.id_mesorregiao, ' '), '') AS id_mesorregiao, nullif(trim(t.nome_mesorregiao, ' '), '') AS nome_mesorregiao,
    nullif(trim(t.id_microrregiao, ' '), '') AS id_microrregiao, nullif(trim(t.nome_microrregiao, ' '), '') AS nome_microrregiao,
    nullif(trim(t.id_regiao_intermediaria, ' '), '') AS id_regiao_intermediaria,
    nullif(trim(t.nome_regiao_intermediaria, ' '), '') AS nome_regiao_intermediaria,
    nullif(trim(t.id_regiao_imediata, ' '), '') AS id_regiao_imediata, nullif(trim(t.nome_regiao_imediata, ' '), '') AS nome_regiao_imediata,
    TRY_CAST(nullif(regexp_extract(t.centroide, '^\s*POINT\s*\(\s*(-?[0-9.]+)\s+(-?[0-9.]+)\s*\)\s*$', 2), '') AS DOUBLE) AS latitude,
    TRY_CAST(nullif(regexp_extract(t.centroide, '^\s*POINT\s*\(\s*(-?[0-9.]+)\s+(-?[0-9.]+)\s*\)\s*$', 1), '') AS DOUBLE) AS longitude,
    (SELECT y FROM popy) AS ano_populacao, p.populacao, (SELECT y FROM gdpy) AS ano_pib, g.pib,
    c.p AS populacao_censo_2022, c.d AS domicilios_2022, c.a AS area_km2,
    CASE WHEN c.a <> 0 THEN round(c.p / c.a, 2) END AS densidade_hab_km2,
    coalesce(nullif(trim(t.nome_regiao_metropolitana, ' '), ''), 'NÃO PERTENCE') AS nome_regiao_metropolitana
  FROM town_lookup t
  LEFT JOIN pop2 p ON p.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN gdp2 g ON g.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN cen c ON c.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  UNION ALL
  SELECT -1, '-1', '-1', 'NÃO INFORMADO', 'NI', 'NÃO INFORMADO', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1',
    'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, 'NÃO INFORMADO'
)
, cells AS (
  SELECT nullif(trim(d1c, ' '), '') AS id_municipio,
    CASE WHEN d4c = '117897' THEN 'TOTAL'
         WHEN regexp_matches(d4n, '^[0-9]{2}\.[0-9]{2}-[0-9] ') THEN substr(d4n, 1, 2) || substr(d4n, 4, 2) || substr(d4n, 7, 1)
    END AS classe_cnae,
    CAST(d3c AS INTEGER) AS ano,
    CASE WHEN d4c <> '117897' THEN regexp_replace(d4n, '^[0-9]{2}\.[0-9]{2}-[0-9] ', '') END AS descricao,
    d2c, v
  FROM stat_cube WHERE tabela = '6450'
),
emp AS (
  SELECT id_municipio, classe_cnae, ano, max(descricao) AS descricao,
    max(CASE WHEN d2c = '706' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::BIGINT WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS BIGINT) END) END) AS unidades,
    max(CASE WHEN d2c = '707' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::BIGINT WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS BIGINT) END) END) AS pessoal_ocupado,
    max(CASE WHEN d2c = '708' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::BIGINT WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS BIGINT) END) END) AS pessoal_assalariado,
    max(CASE WHEN d2c = '662' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::DECIMAL(18,3) WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS DECIMAL(18,3)) END) END) AS salarios_mil_reais,
    coalesce(bool_or(d2c IN ('706', '707', '708', '662') AND trim(v, ' ') = 'X'), false) AS tem_sigilo
  FROM cells WHERE classe_cnae IS NOT NULL GROUP BY ALL
)
, y AS (SELECT max(ano) AS y FROM emp WHERE classe_cnae <> 'TOTAL'),
census AS (SELECT * FROM emp WHERE classe_cnae <> 'TOTAL' AND ano = (SELECT y FROM y)),
reg AS (
  SELECT d.id_municipio_ibge, substr(f.cnae_principal, 1, 5) AS classe, count(*) AS ativos_rfb,
         count(*) FILTER (WHERE NOT coalesce(f.opcao_mei, false)) AS ativos_rfb_sem_mei
  FROM fact_wide f JOIN tdim d ON d.sk_municipio = f.sk_municipio
  WHERE f.eh_ativa AND f.sk_municipio <> -1 GROUP BY ALL
),
j AS (
  SELECT coalesce(c.id_municipio, r.id_municipio_ibge) AS id_municipio_ibge, coalesce(c.classe_cnae, r.classe) AS classe_cnae,
    c.unidades AS unidades_locais_cempre, c.pessoal_ocupado AS pessoal_ocupado_cempre,
    c.pessoal_assalariado AS pessoal_assalariado_cempre, c.salarios_mil_reais, coalesce(c.tem_sigilo, false) AS tem_sigilo,
    coalesce(r.ativos_rfb, 0) AS ativos_rfb, coalesce(r.ativos_rfb_sem_mei, 0) AS ativos_rfb_sem_mei
  FROM census c FULL OUTER JOIN reg r ON c.id_municipio = r.id_municipio_ibge AND c.classe_cnae = r.classe
),
descr AS (SELECT codigo_classe, min(descricao_classe) AS descricao_classe FROM act GROUP BY codigo_classe)
, se AS (SELECT d.sk_municipio, j.id_municipio_ibge, d.nome_municipio AS municipio, d.sigla_uf AS uf, j.classe_cnae,
  ds.descricao_classe, (SELECT y FROM y) AS ano_cempre, j.unidades_locais_cempre, j.pessoal_ocupado_cempre,
  j.pessoal_assalariado_cempre, j.salarios_mil_reais, j.tem_sigilo, j.ativos_rfb::BIGINT AS ativos_rfb,
  j.ativos_rfb_sem_mei::BIGINT AS ativos_rfb_sem_mei,
  CASE WHEN j.unidades_locais_cempre <> 0 THEN round(j.pessoal_ocupado_cempre / j.unidades_locais_cempre, 2) END AS pessoal_por_unidade,
  CASE WHEN j.ativos_rfb <> 0 THEN round(j.unidades_locais_cempre / j.ativos_rfb, 4) END AS razao_unidades_cempre_ativos_rfb,
  (SELECT m FROM params) AS mes_referencia_rfb
FROM j JOIN tdim d ON d.id_municipio_ibge = j.id_municipio_ibge AND d.sk_municipio <> -1
LEFT JOIN descr ds ON ds.codigo_classe = j.classe_cnae
WHERE coalesce(j.unidades_locais_cempre, 0) > 0 OR j.ativos_rfb > 0
)
SELECT 'rule_census_matches_registry' AS regra, uf, count(*) AS avaliados, count(*) FILTER (WHERE ativos_rfb_sem_mei = 0) AS violacoes
FROM se WHERE unidades_locais_cempre >= 3 GROUP BY uf
) t29
)
SELECT regra, sum(avaliados)::BIGINT AS avaliados, sum(violacoes)::BIGINT AS violacoes,
  CASE WHEN sum(avaliados) <> 0 THEN round(100.0 * sum(violacoes) / sum(avaliados), 2) END AS pct_violacoes
FROM r GROUP BY regra
