WITH cs AS (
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
), rows AS (
  SELECT year(f.dat_inicio_atividade)::BIGINT AS ano_coorte, f.sk_cnae, f.sk_porte, t.uf, f.eh_ativa,
         f.dat_inicio_atividade AS ini, CASE WHEN f.sk_data_situacao > 0 THEN f.dat_situacao END AS sit
  FROM fact_wide f LEFT JOIN dim_town t ON t.sk_municipio = f.sk_municipio
  WHERE f.sk_data_inicio_atividade > 0
), g AS (
  SELECT ano_coorte, sk_cnae, sk_porte, uf, count(*) AS n,
    count(*) FILTER (WHERE eh_ativa OR coalesce(sit >= ini + INTERVAL 1 YEAR, false)) AS s1,
    count(*) FILTER (WHERE eh_ativa OR coalesce(sit >= ini + INTERVAL 3 YEAR, false)) AS s3,
    count(*) FILTER (WHERE eh_ativa OR coalesce(sit >= ini + INTERVAL 5 YEAR, false)) AS s5
  FROM rows GROUP BY ALL
), e AS (
  SELECT *, make_date((ano_coorte + 1)::INTEGER, 12, 31) <= (SELECT d FROM asof_date) AS e1,
            make_date((ano_coorte + 3)::INTEGER, 12, 31) <= (SELECT d FROM asof_date) AS e3,
            make_date((ano_coorte + 5)::INTEGER, 12, 31) <= (SELECT d FROM asof_date) AS e5
  FROM g
)
SELECT e.ano_coorte, e.sk_cnae, a.codigo_subclasse AS cnae_principal, e.sk_porte,
  CASE e.sk_porte WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS'
       ELSE 'NÃO INFORMADO' END AS porte,
  e.uf, e.n AS estabelecimentos,
  CASE WHEN e1 THEN n ELSE 0 END::BIGINT AS elegiveis_1a, CASE WHEN e1 THEN s1 ELSE 0 END::BIGINT AS sobreviventes_1a,
  CASE WHEN e1 AND n > 0 THEN s1 / n END AS taxa_1a,
  CASE WHEN e3 THEN n ELSE 0 END::BIGINT AS elegiveis_3a, CASE WHEN e3 THEN s3 ELSE 0 END::BIGINT AS sobreviventes_3a,
  CASE WHEN e3 AND n > 0 THEN s3 / n END AS taxa_3a,
  CASE WHEN e5 THEN n ELSE 0 END::BIGINT AS elegiveis_5a, CASE WHEN e5 THEN s5 ELSE 0 END::BIGINT AS sobreviventes_5a,
  CASE WHEN e5 AND n > 0 THEN s5 / n END AS taxa_5a
FROM e LEFT JOIN dim_act a ON a.sk_cnae = e.sk_cnae
),
ma AS (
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
, inc AS (
  SELECT nullif(trim(d1c, ' '), '') AS id_municipio,
    max(CASE WHEN d2c = '13604' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::BIGINT WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS BIGINT) END) END) AS moradores,
    max(CASE WHEN d2c = '13431' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::DECIMAL(12,2) WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS DECIMAL(12,2)) END) END) AS renda_media,
    max(CASE WHEN d2c = '13534' THEN (CASE WHEN trim(v, ' ') = '-' THEN 0::DECIMAL(12,2) WHEN v IS NULL OR trim(v, ' ') IN ('', 'X', '..', '...') THEN NULL ELSE CAST(trim(v, ' ') AS DECIMAL(12,2)) END) END) AS renda_mediana
  FROM stat_cube WHERE tabela = '10295' AND d4c = '6794' AND d5c = '95251' AND d6c = '95253' AND CAST(d3c AS INTEGER) = 2022
  GROUP BY 1
),
va AS (
  SELECT * FROM (
    SELECT nullif(trim(id_municipio, ' '), '') AS id_municipio, CAST(ano AS INTEGER) AS ano_va,
      CAST(va_agropecuaria AS DOUBLE) AS a, CAST(va_industria AS DOUBLE) AS i, CAST(va_servicos AS DOUBLE) AS s,
      CAST(va_adespss AS DOUBLE) AS g,
      row_number() OVER (PARTITION BY nullif(trim(id_municipio, ' '), '') ORDER BY CAST(ano AS INTEGER) DESC,
        CAST(va_agropecuaria AS DOUBLE) DESC, CAST(va_industria AS DOUBLE) DESC, CAST(va_servicos AS DOUBLE) DESC,
        CAST(va_adespss AS DOUBLE) DESC) AS rn
    FROM town_gdp
    WHERE va_agropecuaria IS NOT NULL AND va_industria IS NOT NULL AND va_servicos IS NOT NULL AND va_adespss IS NOT NULL
  ) WHERE rn = 1
),
flows AS (SELECT DISTINCT mun_origem, mun_destino, q2 FROM town_flows),
dest AS (
  SELECT nullif(trim(mun_origem, ' '), '') AS o, nullif(trim(mun_destino, ' '), '') AS d, TRY_CAST(q2 AS DOUBLE) AS pct,
    row_number() OVER (PARTITION BY nullif(trim(mun_origem, ' '), ''), nullif(trim(mun_destino, ' '), '') = '0'
                       ORDER BY TRY_CAST(q2 AS DOUBLE) DESC, nullif(trim(mun_destino, ' '), '')) AS posto
  FROM flows WHERE TRY_CAST(q2 AS DOUBLE) > 0
),
hub AS (SELECT o, d, pct FROM dest WHERE posto = 1 AND d <> '0'),
tot AS (SELECT * FROM emp WHERE classe_cnae = 'TOTAL' AND ano = (SELECT max(ano) FROM emp WHERE classe_cnae = 'TOTAL')),
tprof AS (
  SELECT nullif(trim(t.id_municipio, ' '), '') AS id_municipio_ibge, inc.moradores AS moradores_renda_2022,
    inc.renda_media AS renda_per_capita_media_2022, inc.renda_mediana AS renda_per_capita_mediana_2022,
    va.ano_va, va.a AS va_agropecuaria, va.i AS va_industria, va.s AS va_servicos, va.g AS va_adm_publica,
    CASE WHEN va.a + va.i + va.s + va.g <> 0 THEN round(100 * va.a / (va.a + va.i + va.s + va.g), 2) END AS pct_va_agropecuaria,
    CASE WHEN va.a + va.i + va.s + va.g <> 0 THEN round(100 * va.i / (va.a + va.i + va.s + va.g), 2) END AS pct_va_industria,
    CASE WHEN va.a + va.i + va.s + va.g <> 0 THEN round(100 * va.s / (va.a + va.i + va.s + va.g), 2) END AS pct_va_servicos,
    CASE WHEN va.a + va.i + va.s + va.g <> 0 THEN round(100 * va.g / (va.a + va.i + va.s + va.g), 2) END AS pct_va_adm_publica,
    hub.d AS id_municipio_polo_compras,
    (SELECT min(nullif(trim(x.nome, ' '), '')) FROM town_lookup x WHERE nullif(trim(x.id_municipio, ' '), '') = hub.d) AS nome_municipio_polo_compras,
    hub.pct AS pct_compras_no_polo,
    tot.ano AS ano_cempre, tot.unidades AS unidades_locais_cempre, tot.pessoal_ocupado AS pessoal_ocupado_cempre
  FROM town_lookup t
  LEFT JOIN inc ON inc.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN va ON va.id_municipio = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN hub ON hub.o = nullif(trim(t.id_municipio, ' '), '')
  LEFT JOIN tot ON tot.id_municipio = nullif(trim(t.id_municipio, ' '), '')
)
, P AS (
  SELECT sk_cnae, sk_municipio, count(*) FILTER (WHERE eh_ativa) AS ativos, count(*) FILTER (WHERE NOT eh_ativa) AS inativos
  FROM fact GROUP BY ALL
),
cur AS (SELECT id_municipio_1 AS a, id_municipio_2 AS b FROM town_neighbours
        WHERE CAST(ano AS INTEGER) = (SELECT max(CAST(ano AS INTEGER)) FROM town_neighbours) AND id_municipio_1 <> id_municipio_2),
edges AS (
  SELECT DISTINCT CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b FROM (SELECT a, b FROM cur UNION SELECT b, a FROM cur)
  WHERE a IN (SELECT id_municipio FROM town_lookup) AND b IN (SELECT id_municipio FROM town_lookup)
),
metro_of AS (SELECT sk_municipio, nome_regiao_metropolitana AS metro FROM tdim WHERE nome_regiao_metropolitana <> 'NÃO PERTENCE'),
nb AS (SELECT p.sk_cnae, e.a AS sk_municipio, sum(p.ativos) AS av, sum(p.inativos) AS iv
       FROM P p JOIN edges e ON e.b = p.sk_municipio GROUP BY ALL),
msum AS (SELECT p.sk_cnae, m.metro, sum(p.ativos) AS am, sum(p.inativos) AS im
         FROM P p JOIN metro_of m ON m.sk_municipio = p.sk_municipio GROUP BY ALL),
pairs AS (
  SELECT sk_cnae, sk_municipio FROM P
  UNION SELECT p.sk_cnae, e.b FROM P p JOIN edges e ON e.a = p.sk_municipio WHERE p.ativos > 0 AND p.sk_cnae <> -1 AND e.b <> -1
  UNION SELECT ms.sk_cnae, m.sk_municipio FROM msum ms JOIN metro_of m ON m.metro = ms.metro
        WHERE ms.am > 0 AND ms.sk_cnae <> -1 AND m.sk_municipio <> -1
),
deg AS (SELECT a AS sk_municipio, count(*) AS q FROM edges GROUP BY a),
area AS (
  SELECT t.sk_municipio,
    CASE WHEN coalesce(x.nd, 0) = 0 THEN t.domicilios_2022 + coalesce(x.sd, 0) END AS dom_area,
    CASE WHEN coalesce(x.na, 0) = 0 THEN t.area_km2 + coalesce(x.sa, 0) END AS km2_area
  FROM tdim t LEFT JOIN (
    SELECT e.a, sum(n.domicilios_2022) AS sd, sum(n.area_km2) AS sa,
           count(*) FILTER (WHERE n.domicilios_2022 IS NULL) AS nd, count(*) FILTER (WHERE n.area_km2 IS NULL) AS na
    FROM edges e JOIN tdim n ON n.sk_municipio = e.b GROUP BY e.a) x ON x.a = t.sk_municipio
),
lab AS (SELECT sk_cnae, min(codigo_subclasse) AS cnae_principal, min(descricao_subclasse) AS desc_cnae_principal
        FROM dim_act GROUP BY sk_cnae)
SELECT pr.sk_cnae, l.cnae_principal, l.desc_cnae_principal, pr.sk_municipio, t.nome_municipio AS municipio, t.sigla_uf AS uf,
  t.nome_regiao_metropolitana, t.domicilios_2022, t.area_km2,
  p.sk_cnae IS NOT NULL AS tem_estabelecimento_local,
  coalesce(p.ativos, 0)::BIGINT AS ativos, coalesce(p.inativos, 0)::BIGINT AS inativos,
  coalesce(d.q, 0)::BIGINT AS qtd_vizinhos, coalesce(nb.av, 0)::BIGINT AS ativos_vizinhos,
  coalesce(nb.iv, 0)::BIGINT AS inativos_vizinhos,
  CASE WHEN t.nome_regiao_metropolitana <> 'NÃO PERTENCE' THEN coalesce(ms.am, 0) END::BIGINT AS ativos_regiao_metropolitana,
  CASE WHEN t.nome_regiao_metropolitana <> 'NÃO PERTENCE' THEN coalesce(ms.im, 0) END::BIGINT AS inativos_regiao_metropolitana,
  CASE WHEN t.domicilios_2022 <> 0 THEN round(coalesce(p.ativos, 0) * 1000.0 / t.domicilios_2022, 6) END AS ativos_por_mil_domicilios,
  CASE WHEN t.area_km2 <> 0 THEN round(coalesce(p.ativos, 0) / t.area_km2, 6) END AS ativos_por_km2,
  CASE WHEN a.dom_area <> 0 THEN round((coalesce(p.ativos, 0) + coalesce(nb.av, 0)) * 1000.0 / a.dom_area, 6) END AS ativos_area_por_mil_domicilios,
  CASE WHEN a.km2_area <> 0 THEN round((coalesce(p.ativos, 0) + coalesce(nb.av, 0)) / a.km2_area, 6) END AS ativos_area_por_km2,
  h.id_municipio_polo_compras, h.nome_municipio_polo_compras, h.pct_compras_no_polo,
  CASE WHEN h.id_municipio_polo_compras IS NOT NULL THEN coalesce(ph.ativos, 0) END::BIGINT AS ativos_no_polo
FROM pairs pr
LEFT JOIN P p ON p.sk_cnae = pr.sk_cnae AND p.sk_municipio = pr.sk_municipio
LEFT JOIN nb ON nb.sk_cnae = pr.sk_cnae AND nb.sk_municipio = pr.sk_municipio
LEFT JOIN tdim t ON t.sk_municipio = pr.sk_municipio
LEFT JOIN deg d ON d.sk_municipio = pr.sk_municipio
LEFT JOIN area a ON a.sk_municipio = pr.sk_municipio
LEFT JOIN msum ms ON ms.sk_cnae = pr.sk_cnae AND ms.metro = t.nome_regiao_metropolitana
LEFT JOIN tprof h ON CAST(h.id_municipio_ibge AS INTEGER) = pr.sk_municipio
LEFT JOIN P ph ON ph.sk_cnae = pr.sk_cnae AND ph.sk_municipio = CAST(h.id_municipio_polo_compras AS INTEGER)
LEFT JOIN lab l ON l.sk_cnae = pr.sk_cnae
),
ns AS (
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
, origin AS (
  SELECT latitude AS olat, longitude AS olon FROM tdim
  WHERE sk_municipio <> -1 AND upper(nome_municipio) = upper('Vale Preta') AND sigla_uf = 'MQ'
  ORDER BY sk_municipio LIMIT 1
),
near AS (
  SELECT d.sk_municipio, d.nome_municipio AS municipio, d.sigla_uf AS uf,
    round(2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(d.latitude - o.olat) / 2), 2)
      + cos(radians(o.olat)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.olon) / 2), 2)))), 2) AS distancia_km
  FROM tdim d, origin o
  WHERE d.sk_municipio <> -1 AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL AND o.olat IS NOT NULL AND o.olon IS NOT NULL
),
sec AS (
  SELECT cnpj_completo, min(c) AS c FROM (SELECT cnpj_completo, unnest(cnaes_secundarios_lista) AS c FROM fact_wide)
  WHERE c IN ('3096509', '8045983', '6134871') GROUP BY cnpj_completo
),
cand AS (
  SELECT f.*, n.municipio, n.uf, n.distancia_km,
    CASE WHEN f.cnae_principal IN ('3096509', '8045983', '6134871') THEN f.cnae_principal ELSE s.c END AS cnae_fornecido,
    CASE WHEN f.cnae_principal IN ('3096509', '8045983', '6134871') THEN 'principal' WHEN s.c IS NOT NULL THEN 'secundario' END AS via
  FROM fact_wide f JOIN near n ON n.sk_municipio = f.sk_municipio LEFT JOIN sec s ON s.cnpj_completo = f.cnpj_completo
  WHERE f.eh_ativa AND n.distancia_km <= 100
)
SELECT cnpj_completo, regexp_replace(regexp_replace(coalesce(nome_fantasia, razao_social), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g'), '(^|[^0-9])[0-9]{11}([^0-9]|$)', '\1***.***.***-**\2', 'g') AS nome,
  CASE WHEN cnae_fornecido IN (SELECT codigo_subclasse FROM act) THEN CAST(cnae_fornecido AS INTEGER) ELSE -1 END AS sk_cnae,
  cnae_fornecido, via, sk_municipio, municipio, uf, distancia_km
FROM cand WHERE cnae_fornecido IS NOT NULL
),
cd AS (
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
), counts AS (
  SELECT sk_cnae, sk_municipio, count(*) FILTER (WHERE eh_ativa) AS ativos,
         count(*) FILTER (WHERE NOT eh_ativa) AS inativos
  FROM fact GROUP BY ALL
), lab AS (
  SELECT c.sk_cnae, a.codigo_subclasse AS cnae_principal, a.descricao_subclasse AS desc_cnae_principal,
         c.sk_municipio, t.municipio, t.uf, t.populacao, c.ativos, c.inativos,
         CASE WHEN t.populacao <> 0 THEN round(c.ativos::DOUBLE * 10000 / t.populacao, 2) END AS ativos_por_10k_hab
  FROM counts c LEFT JOIN dim_act a ON a.sk_cnae = c.sk_cnae LEFT JOIN dim_town t ON t.sk_municipio = c.sk_municipio
)
SELECT *, CASE WHEN ativos_por_10k_hab IS NOT NULL THEN
  (rank() OVER (PARTITION BY cnae_principal, uf, ativos_por_10k_hab IS NULL ORDER BY ativos_por_10k_hab DESC))
  END AS ranking_uf
FROM lab
),
tl AS (SELECT nullif(trim(nome, ' '), '') AS nome, nullif(trim(sigla_uf, ' '), '') AS uf FROM town_lookup),
k AS (SELECT *, ano_coorte || '|' || sk_cnae || '|' || sk_porte || '|' || coalesce(uf, 'NULL') AS chave FROM cs)
SELECT 'taxa_fora' AS verificacao, chave FROM k
WHERE taxa_1a < 0 OR taxa_1a > 1 OR taxa_3a < 0 OR taxa_3a > 1 OR taxa_5a < 0 OR taxa_5a > 1
UNION ALL
SELECT 'taxa_crescente', chave FROM k
WHERE elegiveis_1a > 0 AND elegiveis_3a > 0 AND elegiveis_5a > 0 AND (taxa_3a > taxa_1a OR taxa_5a > taxa_3a)
UNION ALL
SELECT 'area_incompleta', sk_cnae || '|' || sk_municipio FROM cd
WHERE NOT EXISTS (SELECT 1 FROM ma WHERE ma.sk_cnae = cd.sk_cnae AND ma.sk_municipio = cd.sk_municipio)
UNION ALL
SELECT 'distancia', cnpj_completo FROM ns WHERE distancia_km IS NULL OR distancia_km < 0 OR distancia_km > 100
UNION ALL
SELECT 'caso', count(*)::VARCHAR FROM tl WHERE upper(nome) = upper('Vale Preta') AND uf = 'MQ' HAVING count(*) <> 1
