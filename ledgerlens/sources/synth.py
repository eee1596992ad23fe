"""Seeded synthetic tables of any size.

Every value is a hash of (seed, row id, column salt), so a row depends only
on its id: the same parameters give the same rows however Spark splits
``spark.range`` into partitions. Vocabularies (segment names, the span of
processing days) are read from the real tables by Spark.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

CARD_STATUSES = ["00", "10", "11", "85"]
TRANSFER_CHANNELS = ["C1", "71", "7E", "96", "06", "40"]
TRANSFER_SITUATIONS = ["ACSC", "RJCT"]


def _h(seed: int, salt: str) -> Column:
    """Non-negative 63-bit hash of the row id for one column."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")) % F.lit(2**62))


def _pick(values: list[str], seed: int, salt: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (_h(seed, salt) % F.lit(len(values)) + 1).cast("int"))


def _uuid(seed: int, kind: str, index: Column) -> Column:
    hexed = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(kind), index.cast("string")))
    return F.concat_ws("-", hexed.substr(1, 8), hexed.substr(9, 4), hexed.substr(13, 4),
                       hexed.substr(17, 4), hexed.substr(21, 12))


def card_transactions(spark: SparkSession, segments: DataFrame, n: int, customers: int, merchants: int,
                      seed: int, end: date = date(2024, 7, 1), days: int = 365) -> DataFrame:
    """``n`` card transactions dated in the ``days`` days before ``end``.

    ``segments`` holds the names to choose from in its one column.
    """
    names = segments.toDF("subproduto").where("subproduto is not null").distinct()
    numbered = names.withColumn("__s", F.row_number().over(Window.orderBy("subproduto")) - 1)
    start = end - timedelta(days=days)
    seconds = _h(seed, "t") % F.lit(days * 86400)
    ts = F.timestamp_add("SECOND", seconds, F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
    base = spark.range(n).select("id", ts.alias("__t"), (_h(seed, "s") % F.lit(max(names.count(), 1))).alias("__s"))
    return base.join(numbered, "__s", "left").select(
        "id",
        _uuid(seed, "client", _h(seed, "c") % F.lit(customers)).alias("client_id"),
        F.date_format("__t", "yyyy-MM-dd'T'HH:mm:ss").alias("data_transacao"),
        "subproduto",
        _uuid(seed, "merchant", _h(seed, "m") % F.lit(merchants)).alias("estabelecimento"),
        (_h(seed, "v") % F.lit(10_000)).cast("bigint").alias("valor"),
        _pick(CARD_STATUSES, seed, "st").alias("status_transacao"),
        F.year("__t").cast("bigint").alias("ano"),
        F.month("__t").cast("bigint").alias("mes"),
        F.dayofmonth("__t").cast("bigint").alias("dia"),
    )


def transfers(spark: SparkSession, n: int, seed: int, first_day: date, last_day: date) -> DataFrame:
    """``n`` instant transfers as text, dated between ``first_day`` and ``last_day``."""
    span = max((last_day - first_day).days + 1, 1)
    seconds = _h(seed, "t") % F.lit(span * 86400)
    micros = _h(seed, "u") % F.lit(1_000_000)
    ts = F.timestamp_add("MICROSECOND", micros, F.timestamp_add(
        "SECOND", seconds, F.lit(f"{first_day.isoformat()} 00:00:00").cast("timestamp_ntz")))
    base = spark.range(n).select("id", ts.alias("__t"))
    origin = F.lpad((_h(seed, "o") % F.lit(10**11)).cast("string"), 11, "0")
    cents = _h(seed, "v") % F.lit(10_000_000) + F.lit(10)
    return base.select(
        "id",
        origin.alias("NUMERO_CPF_CNPJ_ORIGEM"),
        F.reverse(origin).alias("NUMERO_CPF_CNPJ_DESTINO"),
        _pick(TRANSFER_CHANNELS, seed, "ch").alias("CODIGO_CANAL_DISTRIBUICAO"),
        _pick(TRANSFER_SITUATIONS, seed, "si").alias("CODIGO_SITUACAO_CONSOLIDADA_TRANSFERENCIA"),
        F.format_string("%d.%02d", (cents / 100).cast("bigint"), (cents % 100).cast("int"))
        .alias("VALOR_TRANSACAO_FINANCEIRA"),
        F.date_format("__t", "yyyyMMdd").alias("anomesdia"),
        F.concat(F.date_format("__t", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("-03:00"))
        .alias("DATA_HORA_TRANSACAO_FINANCEIRA"),
    )


def synth_card_transactions(spark: SparkSession, tables_dir: str, n: int = 1_000_000, customers: int = 1_000,
                            merchants: int = 1_000, seed: int = 42) -> DataFrame:
    """Synthetic card transactions whose segments are those of ``product_segments``."""
    segments = read_table(spark, tables_dir, "product_segments").select("subproduto")
    return card_transactions(spark, segments, n, customers, merchants, seed)


def synth_transfers(spark: SparkSession, tables_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Synthetic transfers spanning the processing days of ``pix_transfers_raw``."""
    raw = read_table(spark, tables_dir, "pix_transfers_raw")
    day = F.try_to_date(F.col("anomesdia"), "yyyyMMdd")
    span = raw.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    first = span["lo"] or date(2024, 1, 1)
    last = span["hi"] or first
    return transfers(spark, n, seed, first, last)
