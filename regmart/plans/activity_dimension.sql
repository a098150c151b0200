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
SELECT TRY_CAST(codigo_subclasse AS INTEGER) AS sk_cnae, codigo_secao, descricao_secao, codigo_divisao, descricao_divisao,
  codigo_grupo, descricao_grupo, codigo_classe, descricao_classe, codigo_subclasse, descricao_subclasse
FROM act
UNION ALL SELECT -1, '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO', '-1', 'NÃO INFORMADO'
