"""Loading landed files: registry text extracts, lookup CSVs and statistics JSON.

Registry extracts are headerless ``;``-separated Latin-1 text with every field
quoted, quotes doubled inside fields and newlines allowed inside quotes.  They
are read record by record (``records.py``) and parsed with a fixed all-text schema
per entity; records with the wrong number of fields are quarantined with their
file and line.  A month is published only when its reject rate is within the limit,
and publication replaces exactly that month, so a failed load leaves the previous
copy in place and a rerun leaves one copy.

Parsed rows are written once, with a folder for each month and its malformed records.
Accepted months are published from there, so nothing is parsed or written twice.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regmart.sources.published import PublishedTables
from regmart.sources.records import read_records

# The registry's code lists: activities, towns, legal forms, reasons, countries and qualifications.
CODE_LISTS = ("cnaes", "municipios", "naturezas", "motivos", "paises", "qualificacoes")
# Fixed column order of each registry extract.
REGISTRY_COLUMNS = {
    "registry_companies": ["cnpj_raiz", "razao_social", "natureza_jur", "qualificacao_resp",
                           "capital_soc", "porte", "ente_fed_resp"],
    "registry_establishments": [
        "cnpj_raiz", "cnpj_ordem", "cnpj_dv", "ind_matriz_filial", "nome_fantasia", "situacao",
        "dat_situacao", "mot_situacao", "cidade_exterior", "pais", "dat_inicio_atividade",
        "cnae_principal", "cnaes_secundarios", "tip_logradouro", "logradouro", "num_logradouro",
        "compl_logradouro", "bairro", "cep", "uf", "municipio", "ddd1", "tel1", "ddd2", "tel2",
        "ddd_fax", "fax", "email", "sit_especial", "dat_sit_especial"],
    "registry_tax_regime": ["cnpj_raiz", "opcao_simples", "dat_opcao_simples", "dat_exclusao_simples",
                            "opcao_mei", "dat_opcao_mei", "dat_exclusao_mei"],
} | {code_list: ["codigo", "descricao"] for code_list in CODE_LISTS}
CORRUPT = "_registro_corrompido"
# Largest share of rejected lines an entity may have and still be published.
MAX_REJECT_RATE = 1e-4
# A character that never occurs in the extracts, so an unquoted empty field
# reads as NULL while a quoted empty field reads as an empty string.
NO_NULL_TOKEN = "\u0000"


def read_registry_text(spark: SparkSession, files: list[tuple[str, str]], entity: str) -> DataFrame:
    """Parse the registry text of (month, path) files with the entity's fixed all-text schema.

    Adds ``_arquivo_origem`` (the file name), ``_mes_referencia`` and ``_linha``; malformed
    records keep their text in the corrupt-record column.  A file is read by a single task, so
    the records of a few files are spread over all cores before they are parsed.
    """
    schema = ", ".join(f"{c} string" for c in [*REGISTRY_COLUMNS[entity], CORRUPT])
    options = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "nullValue": NO_NULL_TOKEN}
    records, cores = read_records(spark, files), spark.sparkContext.defaultParallelism
    if len(files) < cores:
        records = records.repartition(cores, "mes", "arquivo", "linha")
    return records.select(
        F.from_csv("registro", schema, options).alias("r"), F.col("arquivo").alias("_arquivo_origem"),
        F.col("mes").alias("_mes_referencia"), F.col("linha").alias("_linha")).select("r.*", "_arquivo_origem", "_mes_referencia", "_linha")


# Extract-date token in an archive name: D<last digit of the year><MMDD>.
EXTRACT_TOKEN = r"D([0-9])([0-9]{2})([0-9]{2})"


def extract_date_from_name(name: Column, month: Column) -> Column:
    """Extract date from a ``D<y><MMDD>`` name token, the year's last digit
    resolved against the snapshot year; NULL without a valid token."""
    ref = F.substring(month, 1, 4).cast("int")
    y = F.regexp_extract(name, EXTRACT_TOKEN, 1)
    year = ref - F.pmod(ref - y.try_cast("int"), F.lit(10))
    txt = F.concat(year.cast("string"), F.regexp_extract(name, EXTRACT_TOKEN, 2),
                   F.regexp_extract(name, EXTRACT_TOKEN, 3))
    return F.when(y != "", F.try_to_date(txt, "yyyyMMdd"))


FILE = ("_mes_referencia", "_arquivo_origem")


def stamp_lineage(df: DataFrame, ingested_at: dt.datetime, extract_dates: DataFrame | None = None) -> DataFrame:
    """Add the extract date and the ingest instant.

    ``extract_dates`` (month, file name, date) overrides the date read from the
    name token, for deliveries whose manifest states it.
    """
    out = df.withColumn("_data_referencia", extract_date_from_name(F.col("_arquivo_origem"), F.col("_mes_referencia")))
    if extract_dates is not None:
        # One row per file; a shuffle by file would put a whole file into one task.
        ed = F.broadcast(extract_dates.select(*FILE, F.col("_data_referencia").alias("_d")))
        out = out.join(ed, list(FILE), "left").withColumn(
            "_data_referencia", F.coalesce("_d", "_data_referencia")).drop("_d")
    return out.withColumn("_ingerido_em", F.lit(ingested_at).cast("timestamp_ntz"))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stage_registry(spark: SparkSession, entity: str, files: list[tuple[str, str]], published: PublishedTables,
                   ingested_at: dt.datetime | None = None, extract_dates: DataFrame | None = None,
                   max_reject_rate: float = MAX_REJECT_RATE) -> DataFrame:
    """Load one entity's (month, path) files and stage each month whose reject rate allows it.

    Returns one row per file: (entidade, mes_referencia, arquivo, linhas_lidas,
    linhas_rejeitadas, publicado).  Malformed lines are staged as the table
    ``<entity>_rejeitados``, with their file and line, also for refused months.
    """
    parsed = stamp_lineage(read_registry_text(spark, files, entity), ingested_at or utc_now(), extract_dates)
    # Malformed records hold their text and line in the first two columns, so that the others need no columns for them.
    text, line = REGISTRY_COLUMNS[entity][:2]
    bad = F.col(CORRUPT).isNotNull()
    rows = parsed.withColumns({
        text: F.when(bad, F.col(CORRUPT)).otherwise(F.col(text)), line: F.when(bad, F.col("_linha").cast("string")).otherwise(F.col(line)),
        "mes": F.col("_mes_referencia"), "malformada": bad.cast("int")}).drop(CORRUPT, "_linha")
    path = published.new_folder(entity)
    rows.write.partitionBy("mes", "malformada").parquet(path)
    per_file = spark.read.schema(rows.schema).parquet(path).groupBy(*FILE).agg(
        F.count_if(F.col("malformada") == 0).alias("linhas_lidas"), F.count_if(F.col("malformada") == 1).alias("linhas_rejeitadas"))
    counts, names = {}, {(month, path.rsplit("/", 1)[-1]) for month, path in files}
    for r in per_file.collect():  # one row per file
        counts[r["_mes_referencia"], r["_arquivo_origem"]] = r["linhas_lidas"], r["linhas_rejeitadas"]
    accepted = set()
    for month in sorted({month for month, _ in files}):
        kept, rejected = map(sum, zip((0, 0), *[n for (m, _), n in counts.items() if m == month]))
        if rejected:
            published.stage(f"{entity}_rejeitados", spark.read.parquet(f"{path}/mes={month}/malformada=1").select(
                *FILE, F.col(line).cast("long").alias("linha"), F.col(text).alias("registro")), month)
        if kept and rejected / (kept + rejected) <= max_reject_rate:
            accepted.add(month)
            published.stage_written(entity, f"{path}/mes={month}/malformada=0", month)
    return spark.createDataFrame(
        [(entity, month, name, *counts.get((month, name), (0, 0)), month in accepted) for month, name in sorted(names)],
        "entidade string, mes_referencia string, arquivo string, linhas_lidas long, linhas_rejeitadas long, publicado boolean")


def load_registry(spark: SparkSession, files: dict[str, list[tuple[str, str]]], out_root: str, **options) -> DataFrame:
    """Load the (month, path) files of each entity and publish the accepted months under ``out_root`` together."""
    published = PublishedTables(spark, out_root)
    loaded = reduce(DataFrame.unionByName, [
        stage_registry(spark, entity, paths, published, **options) for entity, paths in files.items()])
    published.publish()
    return loaded


def published_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """All published code lists as one table, every line as it was in its file."""
    published = PublishedTables(spark, root)
    none = spark.createDataFrame([], "entidade string, codigo string, descricao string, arquivo string, mes_referencia string")
    return reduce(DataFrame.unionByName, [none] + [
        published.read(entity).select(F.lit(entity).alias("entidade"), "codigo", "descricao", F.col("_arquivo_origem").alias("arquivo"),
                                      F.col("_mes_referencia").alias("mes_referencia"))
        for entity in CODE_LISTS if entity in published.names()])


# ---------------------------------------------------------------- lookups

class LoadRefused(ValueError):
    """A file could not be loaded as published (parse error, empty, bad header)."""


def snake_case(name: str) -> str:
    """Header text to lower-case ASCII snake case, accents removed."""
    s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s


def normalize_sheet(df: DataFrame) -> DataFrame:
    """Exported spreadsheet tab: headers to ASCII snake case, blank rows dropped.

    Headers that collide after normalization are refused; empty text cells
    become NULL so a row of blanks is dropped.
    """
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise LoadRefused(f"duplicate column names after normalization: {names}")
    out = df.toDF(*names).select(*[F.nullif(F.btrim(F.col(c).cast("string"), F.lit(" ")), F.lit("")).alias(c)
                                   for c in names])
    return out.dropna(how="all")


def read_lookup_csv(spark: SparkSession, path: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """A gzip UTF-8 CSV with a header: all text, normalized names, blank rows dropped.

    Any parse error fails the load (FAILFAST); duplicate names after
    normalization and empty files are refused.
    """
    at = ingested_at or utc_now()
    reader = (spark.read.option("multiLine", True).option("escape", '"').option("mode", "FAILFAST")
              .option("encoding", "UTF-8").option("nullValue", NO_NULL_TOKEN))
    # Spark renames repeated headers, so the header is read as a row, too.
    header = reader.csv(path).first()
    names = [snake_case(c or "") for c in header or ()]
    if len(set(names)) != len(names):
        raise LoadRefused(f"{path}: duplicate column names after normalization: {names}")
    if not names:
        raise LoadRefused(f"{path}: no header")
    df = reader.option("header", True).csv(path).toDF(*names).dropna(how="all")
    return (df.withColumn("_arquivo_origem", F.col("_metadata.file_name"))
            .withColumn("_ingerido_em", F.lit(at).cast("timestamp_ntz")))


def load_lookups(spark: SparkSession, files: dict[str, str | None], out_root: str,
                 optional: dict[str, list[str]], ingested_at: dt.datetime | None = None) -> DataFrame:
    """Load every lookup file; a missing optional table becomes an empty table.

    Returns (tabela, linhas, colunas).  The whole load fails if any file fails.
    """
    loaded: dict[str, DataFrame] = {}
    for table, path in files.items():
        if path is None:
            if table not in optional:
                raise LoadRefused(f"{table}: required file is missing")
            schema = StructType([StructField(c, StringType()) for c in optional[table]])
            df = spark.createDataFrame([], schema)
        else:
            df = read_lookup_csv(spark, path, ingested_at)
        loaded[table] = df
    stats = []
    for table, df in loaded.items():
        n = df.count()
        if n == 0 and files[table] is not None:
            raise LoadRefused(f"{table}: file has no rows")
        data_cols = [c for c in df.columns if not c.startswith("_")]
        stats.append((table, n, len(data_cols)))
    for table, df in loaded.items():
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{table}.parquet")
    return spark.createDataFrame(stats, "tabela string, linhas long, colunas long")


# ---------------------------------------------------------------- statistics cube

CUBE_COLUMNS = ["tabela", "nc", "nn", "mc", "mn", "v", "d1c", "d1n", "d2c", "d2n", "d3c", "d3n",
                "d4c", "d4n", "d5c", "d5n", "d6c", "d6n"]


def read_stat_json(spark: SparkSession, paths: list[str], ingested_at: dt.datetime | None = None
                   ) -> DataFrame:
    """JSON arrays of cube cells with upper-case keys, read as declared text columns.

    The slices of one load must share one period (``d3c``); a load mixing
    periods is refused.
    """
    at = ingested_at or utc_now()
    schema = StructType([StructField(c.upper(), StringType()) for c in CUBE_COLUMNS])
    df = spark.read.schema(schema).option("multiLine", True).json(paths)
    df = df.toDF(*[c.lower() for c in df.columns])
    periods = df.select("d3c").distinct().limit(2).count()
    if periods > 1:
        raise LoadRefused(f"slices of one load disagree on the period: {paths}")
    return (df.withColumn("_arquivo_origem", F.col("_metadata.file_name"))
            .withColumn("_ingerido_em", F.lit(at).cast("timestamp_ntz")))


def load_stat_cube(spark: SparkSession, loads: list[list[str]], out_path: str,
                   ingested_at: dt.datetime | None = None) -> DataFrame:
    """Load each group of slices (one period each), write the cube, count cells.

    Returns (tabela, ano, celulas, suprimidas).
    """
    frames = [read_stat_json(spark, paths, ingested_at) for paths in loads]
    cube = frames[0]
    for f in frames[1:]:
        cube = cube.unionByName(f)
    cube.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written.groupBy("tabela", F.col("d3c").alias("ano")).agg(
        F.count(F.lit(1)).alias("celulas"), F.count_if(F.col("v") == "X").alias("suprimidas"))


# ---------------------------------------------------------------- publishing

class ContractViolation(ValueError):
    """A table about to be published does not match its declared schema."""


def checked_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """The table itself, once its columns and types match its contract.

    Column order, names and types must match exactly; nullability is not
    compared (Spark widens it freely).
    """
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ContractViolation(f"schema {got} does not match the contract {want}")
    return df


def write_mart(df: DataFrame, schema: StructType, path: str, partition: str | None = None) -> None:
    """Publish a table after checking its columns and types against its contract.

    Month-partitioned tables replace only the partitions present in ``df``.
    """
    w = checked_columns(df, schema).write.mode("overwrite")
    if partition:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
    w.parquet(path)
