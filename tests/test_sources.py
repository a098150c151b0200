"""Loaders of landed files on small files written by the tests (made-up rows)."""

from __future__ import annotations

import gzip
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from regmart.sources import ingest, ledger, records
from regmart.sources.published import PublishedTables
from regmart.sources.tables import Tables

# Made-up company rows: a quoted field with a newline and a doubled quote, a
# NULL (empty) field, an empty quoted field and one line with too few fields.
ROWS = [
    '"00000001";"ACME ""MATRIZ""";"2062";"49";"100,00";"01";',
    '"00000002";"LINHA\nDUPLA";"2135";"50";"";"01";',
    '"00000003";"São João";"2062";"49";"1,50";"03";""',
    '"00000004";"CURTA"',
]


def write_latin1(path, lines):
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write("\n".join(lines) + "\n")


def zipped(path, **members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("latin-1"))


def test_registry_text_parses_quirks(spark):
    d = tempfile.mkdtemp()
    path = os.path.join(d, "Empresas0.zip")
    write_latin1(path, ROWS)
    df = ingest.read_registry_text(spark, [("2026-09", path)], "registry_companies")
    rows = {r["cnpj_raiz"]: r for r in df.collect()}
    assert rows["00000001"]["razao_social"] == 'ACME "MATRIZ"'
    assert rows["00000002"]["razao_social"] == "LINHA\nDUPLA"
    assert rows["00000002"]["capital_soc"] == ""
    assert rows["00000001"]["ente_fed_resp"] is None
    assert rows["00000003"]["razao_social"] == "São João"
    assert rows["00000004"][ingest.CORRUPT] is not None
    assert {r["_arquivo_origem"] for r in rows.values()} == {"Empresas0.zip"}
    assert [rows[f"0000000{i}"]["_linha"] for i in (1, 2, 3, 4)] == [1, 2, 4, 5]


def test_all_cores_parse_the_records_of_one_file(spark):
    path = os.path.join(tempfile.mkdtemp(), "Simples.txt")
    write_latin1(path, [f'"{i}";"A"' for i in range(1000)])
    df = ingest.read_registry_text(spark, [("2026-09", path)], "cnaes")
    assert len({r[0] for r in df.select(F.spark_partition_id()).collect()}) == spark.sparkContext.defaultParallelism
    assert {(r["codigo"], r["_linha"]) for r in df.collect()} == {(str(i), i + 1) for i in range(1000)}


def test_refused_months_keep_their_rows(spark):
    d = tempfile.mkdtemp()
    good, bad = os.path.join(d, "Empresas0.zip"), os.path.join(d, "Empresas1.zip")
    write_latin1(good, ROWS[:3])
    write_latin1(bad, ROWS)
    load = lambda month, *paths, **options: [tuple(r)[1:] for r in ingest.load_registry(
        spark, {"registry_companies": [(month, p) for p in paths]}, f"{d}/raw", **options).collect()]
    assert load("2026-09", good, bad, max_reject_rate=0.5) == [("2026-09", "Empresas0.zip", 3, 0, True), ("2026-09", "Empresas1.zip", 3, 1, True)]
    assert load("2026-08", good) == [("2026-08", "Empresas0.zip", 3, 0, True)]
    assert load("2026-09", bad) == [("2026-09", "Empresas1.zip", 3, 1, False)]
    # The loaded tables can be read by every job.
    rows = Tables(spark, f"{d}/raw").read("registry_companies").groupBy("_mes_referencia").count().collect()
    assert {tuple(r) for r in rows} == {("2026-08", 3), ("2026-09", 6)}
    rejected = PublishedTables(spark, f"{d}/raw").read("registry_companies_rejeitados").collect()
    assert [(r["_arquivo_origem"], r["linha"], r["registro"]) for r in rejected] == [("Empresas1.zip", 5, ROWS[3])]


def test_archives_are_read_in_pieces(monkeypatch):
    d = tempfile.mkdtemp()
    body = "\n".join(ROWS * 200)
    zipped(f"{d}/a.zip", EMPRECSV=body)
    whole = [r for part in records.records(f"{d}/a.zip") for r in part]
    assert [text for _, text in whole] == ROWS * 200 and whole[-1][0] == 1000
    monkeypatch.setattr(records, "READ_BYTES", 100)
    parts = list(records.records(f"file://{d}/a.zip"))
    assert len(parts) > 100 and [r for part in parts for r in part] == whole
    write_latin1(f"{d}/open.txt", ['"1";"a"', '', '"2";"never closed', 'x'])
    assert [r for part in records.records(f"{d}/open.txt") for r in part] == [(1, '"1";"a"'), (3, '"2";"never closed\nx')]


def test_bad_archives_are_refused():
    d = tempfile.mkdtemp()
    zipped(f"{d}/two.zip", A="x", B="y")
    zipped(f"{d}/path.zip", **{"../up": "x"})
    zipped(f"{d}/sum.zip", A="content")
    data = open(f"{d}/sum.zip", "rb").read().replace(b"content", b"contend")
    open(f"{d}/sum.zip", "wb").write(data)
    for name in ("two", "path", "sum"):
        with pytest.raises(records.ArchiveRefused):
            list(records.records(f"{d}/{name}.zip"))


def test_only_changed_files_are_loaded(spark):
    d = tempfile.mkdtemp()
    files = []
    for entity, lines in (("registry_companies", ROWS[:3]), ("cnaes", ['"1";"Trigo"', '"2";"Mel"'])):
        for month in ("2026-08", "2026-09"):
            path = f"{d}/{month}-{entity}.zip"
            zipped(path, DADOS="\n".join(lines))
            files.append((entity, month, path))

    def loaded():
        rows = ledger.load_changed(spark, files, f"{d}/raw").collect()
        assert len(rows) == 4 and all(r["linhas_lidas"] in (2, 3) for r in rows)
        return {(r["entidade"], r["mes_referencia"]) for r in rows if r["recarregar"]}

    assert len(loaded()) == 4
    assert loaded() == set()
    zipped(files[3][2], DADOS='"1";"Trigo"\n"2";"Sal"')
    assert loaded() == {("cnaes", "2026-09")}
    assert loaded() == set()
    codes = {(r["descricao"], r["mes_referencia"]) for r in ingest.published_code_lists(spark, f"{d}/raw").collect()}
    assert codes == {("Trigo", "2026-08"), ("Mel", "2026-08"), ("Trigo", "2026-09"), ("Sal", "2026-09")}


def test_repeated_headers_are_refused(spark):
    d = tempfile.mkdtemp()
    for name, text in (("twice", "id,nome,nome\n1,a,b\n"), ("accent", "id,Código,codigo\n1,a,b\n"), ("empty", "")):
        with gzip.open(f"{d}/{name}.csv.gz", "wt", encoding="utf-8") as f:
            f.write(text)
        with pytest.raises(ingest.LoadRefused):
            ingest.read_lookup_csv(spark, f"{d}/{name}.csv.gz")


def test_sheet_normalization_refuses_duplicates(spark):
    df = spark.createDataFrame([("1", " "), (" ", "")], ["Código Município", "Nome"])
    out = ingest.normalize_sheet(df)
    assert out.columns == ["codigo_municipio", "nome"]
    assert out.count() == 1
    with pytest.raises(ingest.LoadRefused):
        ingest.normalize_sheet(spark.createDataFrame([("1", "2")], ["Nome", "nome"]))


def test_write_mart_checks_contract(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    df = spark.range(3)
    d = tempfile.mkdtemp()
    ingest.write_mart(df, StructType([StructField("id", LongType())]), f"{d}/ok")
    with pytest.raises(ingest.ContractViolation):
        ingest.write_mart(df, StructType([StructField("n", LongType())]), f"{d}/bad")
