"""A small registry of bakeries, mills and their suppliers, made up for the tests.

Towns, companies, ids and dates are invented.  Each company is there for what
its comment says; ``deliver`` writes chosen months, so a test can land another
one later.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

BAKERY, MILL, BREAD_WHOLESALE, HONEY = "4721102", "1062700", "4637104", "159801"
PEDRA_LISA, VALE_CLARO, MORRO_ALTO, PEDRA_LISA_NORTH, NOWHERE = "8801", "8803", "8805", "1201", "7777"

EST_COLS = [
    "cnpj_raiz", "cnpj_ordem", "cnpj_dv", "ind_matriz_filial", "nome_fantasia", "situacao",
    "dat_situacao", "mot_situacao", "cidade_exterior", "pais", "dat_inicio_atividade",
    "cnae_principal", "cnaes_secundarios", "tip_logradouro", "logradouro", "num_logradouro",
    "compl_logradouro", "bairro", "cep", "uf", "municipio", "ddd1", "tel1", "ddd2", "tel2",
    "ddd_fax", "fax", "email", "sit_especial", "dat_sit_especial"]


def weighted_digit(digits: str, top: int) -> str:
    """Check digit by weights that rise from 2 at the right end and start again after ``top``."""
    total = sum(int(d) * (2 + i % (top - 1)) for i, d in enumerate(reversed(digits)))
    return str((11 - total % 11) % 11 % 10)


def with_check_digits(digits: str, top: int) -> str:
    for _ in range(2):
        digits += weighted_digit(digits, top)
    return digits


PERSONAL_ID = with_check_digits("305917264", 11)


def shop(root: str, branch: int, activity: str, town: str, opened: str, **other: str | None) -> tuple:
    """One establishment row, active since it opened unless ``other`` says differently."""
    full = with_check_digits(f"{root}{branch:04d}", 9)
    row = dict.fromkeys(EST_COLS) | {
        "cnpj_raiz": root, "cnpj_ordem": full[8:12], "cnpj_dv": full[12:], "ind_matriz_filial": "1" if branch == 1 else "2",
        "situacao": "02", "dat_situacao": opened, "mot_situacao": "00", "dat_inicio_atividade": opened,
        "cnae_principal": activity, "municipio": town, "uf": "SC", "email": "padaria@exemplo.invalid"} | other
    return tuple(row.values())


# A chain: two open bakeries and one that closed for a stated reason.
CHAIN = [
    shop("70100200", 1, BAKERY, PEDRA_LISA, "20160307", nome_fantasia="Pão da Serra"),
    shop("70100200", 2, BAKERY, VALE_CLARO, "20190812"),
    shop("70100200", 3, BAKERY, MORRO_ALTO, "20200115", situacao="08", dat_situacao="20240520", mot_situacao="01"),
]
# A sole trader who also mills flour, listed twice as a secondary activity.
TRADER = shop("70300400", 1, BAKERY, PEDRA_LISA, "20230109", cnaes_secundarios=f"{MILL},{MILL}")
# An old mill whose secondary activity repeats the primary one; eleven digits in its name are no valid personal id.
OLD_MILL = shop("70500600", 1, MILL, MORRO_ALTO, "19991231", cnaes_secundarios=MILL, nome_fantasia="Moinho 11122233344")
# A wholesaler closed without a reason, with a bakery opened afterwards under an undated special status.
WHOLESALER = [
    shop("70700800", 1, BREAD_WHOLESALE, VALE_CLARO, "20110411", situacao="08", dat_situacao="20210630"),
    shop("70700800", 2, BAKERY, PEDRA_LISA, "20220202", sit_especial="EM REVISAO"),
]
# Suspended, never dated, in a town and an activity that nobody knows.
LOST = shop("70900100", 1, "9999901", NOWHERE, "20180618", situacao="03", dat_situacao=None, mot_situacao="02")
# A beekeeper in the other Pedra Lisa with wrong check digits.
BEEKEEPER = shop("71100300", 1, HONEY, PEDRA_LISA_NORTH, "20210921", cnpj_dv="99", uf="PI")

ESTABLISHMENTS = {
    "2026-08": [*CHAIN, TRADER],
    "2026-09": [*CHAIN, TRADER, TRADER, OLD_MILL, *WHOLESALER, LOST, BEEKEEPER],
    "2026-10": [*CHAIN, TRADER, OLD_MILL],
}
EXTRACTED = {"2026-08": dt.date(2026, 8, 8), "2026-09": dt.date(2026, 9, 12), "2026-10": dt.date(2026, 10, 10)}

COMPANIES = [
    # root, name, legal form, qualification, capital, size, public body
    ("70100200", "PAO DA SERRA LTDA", "2062", "49", "85000,00", "05", None),
    ("70300400", f"JOANA DO FORNO {PERSONAL_ID}", "2135", "50", "700,25", "01", None),
    ("70500600", "MOINHO VELHO LTDA", "2062", "49", "12.000,00", "05", None),
    ("70500600", None, "0000", "00", "0,00", "00", None),  # a ghost row beside the real one
    ("70700800", "ATACADO TRIGAL LTDA", "2062", "49", "40,5", "01", None),
    ("70900100", "PERDIDA LTDA", "2062", "49", "-30,00", "03", None),
    ("71100300", "MEL DO NORTE", "9998", "49", "90", "", None),
]
REGIME = [
    # root, simplified regime with opt-in and exclusion, sole-trader regime with opt-in and exclusion
    ("70100200", "S", "20060301", "20050101", "N", "00000000", "00000000"),
    ("70300400", "S", "20230109", "00000000", "S", "20230109", "00000000"),
    ("70500600", "N", "00000000", "00000000", "S", "20081115", "00000000"),
]
CODES = [
    *(("cnaes", code, "atividade") for code in (BAKERY, MILL, BREAD_WHOLESALE, HONEY)),
    *(("municipios", code, "cidade") for code in (PEDRA_LISA, VALE_CLARO, MORRO_ALTO, PEDRA_LISA_NORTH, "9707")),
    *(("naturezas", code, "forma") for code in ("2062", "2135")),
    *(("motivos", code, "motivo") for code in ("00", "01", "02")),
]


def town(official: str, code: str, name: str, state: tuple[str, str, str], metro: str | None, point: str) -> tuple:
    region = (official[:5], f"Região de {name}")
    return (official, code, name, *state, *region, *region, *region, *region, metro and "RM77", metro, point)


SOUTH, NORTH = ("SC", "Santa Catarina", "Sul"), ("PI", "Piauí", "Nordeste")
TOWNS = [
    town("4299101", PEDRA_LISA, "Pedra Lisa", SOUTH, "RM Serra Azul", "POINT(-49.50 -27.10)"),
    town("4299202", VALE_CLARO, "Vale Claro", SOUTH, "RM Serra Azul", "POINT(-49.62 -27.05)"),
    town("4299303", MORRO_ALTO, "Morro Alto", SOUTH, None, "POINT(-49.40 -27.25)"),
    town("2299404", PEDRA_LISA_NORTH, "Pedra Lisa", NORTH, None, "POINT(-42.00 -6.00)"),
]
ACTIVITIES = [
    (BAKERY, "Padaria", "47211", "Pães", "472", "Alimentos", "47", "Varejo", "G", "Comércio"),
    (MILL, "Moagem de trigo", "10627", "Moagem", "106", "Grãos", "10", "Alimentos", "C", "Indústria"),
    (BREAD_WHOLESALE, "Atacado de pães", "46371", "Pães", "463", "Alimentos", "46", "Atacado", "G", "Comércio"),
    (HONEY, "Apicultura", "1598", "Abelhas", "15", "Pecuária", "1", "Agropecuária", "A", "Campo"),
]
REFERENCE = {
    "town_lookup": ("id_municipio id_municipio_rf nome sigla_uf nome_uf nome_regiao id_microrregiao nome_microrregiao "
                    "id_mesorregiao nome_mesorregiao id_regiao_imediata nome_regiao_imediata id_regiao_intermediaria "
                    "nome_regiao_intermediaria id_regiao_metropolitana nome_regiao_metropolitana centroide", TOWNS),
    "activity_hierarchy": ("subclasse descricao_subclasse classe descricao_classe grupo descricao_grupo divisao "
                           "descricao_divisao secao descricao_secao", ACTIVITIES),
    "town_population": ("ano sigla_uf id_municipio populacao",
                        [("2022", "SC", "4299101", "23000"), ("2024", "SC", "4299101", "24000"),
                         ("2024", "SC", "4299202", "9100"), ("2024", "SC", "4299303", None)]),
    "town_gdp": ("id_municipio ano pib impostos_liquidos va va_agropecuaria va_industria va_servicos va_adespss",
                 [("4299101", "2021", "730", "30", "700", "60", "140", "390", "110")]),
    "town_census": ("id_municipio sigla_uf domicilios populacao area",
                    [("4299101", "SC", "8200", "23400", "310.5"), ("4299303", "SC", None, "4100", "95.0")]),
    "town_neighbours": ("ano id_municipio_1 id_municipio_2",
                        [("2020", "4299303", "4299101"), ("2020", "4299101", "4299202"), ("2020", "4299202", "4299202")]),
    "stat_cube": ("tabela nc nn mc mn v d1c d1n d2c d2n d3c d3n d4c d4n d5c d5n d6c d6n",
                  [("6450", "6", "Município", "45", "Unidades", units, "4299101", "Pedra Lisa", "706", "Unidades", "2022",
                    "2022", group, name, None, None, None, None)
                   for units, group, name in (("5", "21", "47.21-1 Pães"), ("12", "117897", "Total"))]),
    "town_flows": ("mun_origem mun_destino q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 perc_lig ia",
                   [("4299303", "4299101", "80", "65", *[None] * 8, "70", "2.0"),
                    ("4299303", "0", "20", "35", *[None] * 8, "30", "0.4")]),
}


def deliver(spark: SparkSession, root: str, months: list[str]) -> str:
    """Write the registry with the given months under ``root``, and the reference tables once."""
    os.makedirs(root, exist_ok=True)

    def write(name: str, columns: list[str], rows: list[tuple], lineage: str) -> None:
        schema = ", ".join([f"{c} string" for c in columns] + [lineage])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    def registry(name: str, columns: str | list[str], rows_of: dict[str, list[tuple]]) -> None:
        columns = columns.split() if isinstance(columns, str) else columns
        rows = [(*row, f"{name}-{month}.zip", month, EXTRACTED[month], dt.datetime(2026, int(month[5:]), 20, 6))
                for month in months for row in rows_of[month]]
        write(name, columns, rows, "_arquivo_origem string, _mes_referencia string, _data_referencia date, _ingerido_em timestamp")

    same = lambda rows: dict.fromkeys(months, rows)
    registry("registry_establishments", EST_COLS, ESTABLISHMENTS)
    registry("registry_companies", "cnpj_raiz razao_social natureza_jur qualificacao_resp capital_soc porte ente_fed_resp",
             same(COMPANIES))
    registry("registry_tax_regime", "cnpj_raiz opcao_simples dat_opcao_simples dat_exclusao_simples opcao_mei "
             "dat_opcao_mei dat_exclusao_mei", same(REGIME))
    registry("registry_code_lists", "entidade codigo descricao", same(CODES))
    for name, (columns, rows) in REFERENCE.items():
        if not os.path.exists(f"{root}/{name}.parquet"):
            write(name, columns.split(), [(*r, f"{name}.csv", dt.datetime(2026, 7, 1)) for r in rows],
                  "_arquivo_origem string, _ingerido_em timestamp")
    return root
