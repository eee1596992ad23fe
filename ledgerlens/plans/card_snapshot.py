"""Card snapshot jobs: clean raw transactions into a date/segment-partitioned table.

The snapshot keeps ``client_id, estabelecimento, data_transacao, valor,
anomesdia, subproduto`` and is partitioned by ``anomesdia`` and
``subproduto``. Writes use dynamic partition overwrite, so a rerun only
replaces the days present in its input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import rules
from ledgerlens.plans import cards
from ledgerlens.plans import contracts as C
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import latest_partition
from ledgerlens.sources.writers import read_back, write_table

SNAPSHOT_SCHEMA = (
    "client_id string, estabelecimento string, data_transacao string, valor bigint, "
    "anomesdia string, subproduto string"
)


def write_snapshot(raw: DataFrame, segments: DataFrame, path: str, *, contract: dict | None = None,
                   rows_per_file: int | None = None) -> None:
    """Clean ``raw`` by the snapshot contract and write it under ``path``."""
    contract = contract or C.snapshot_contract()
    snap = cards.snapshot_rows(raw, segments, contract)
    writing = dict(contract["writing"])
    if rows_per_file:
        writing["rows_per_file"] = rows_per_file
    write_table(snap, path, writing)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table with its declared schema (partition columns stay text)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*C.SNAPSHOT_COLUMNS)


def card_snapshot(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the card snapshot (to ``output`` or a fresh shared folder) and read it back."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    path = output or fresh_dir(spark, "card_snapshot")
    write_snapshot(raw, segments, path)
    return read_snapshot(spark, path)


def sized_file_write(spark: SparkSession, tables_dir: str, rows_per_file: int = 450,
                     output: str | None = None) -> DataFrame:
    """The snapshot written with at most ``rows_per_file`` rows per file, read back."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    path = output or fresh_dir(spark, "card_snapshot_sized")
    write_snapshot(raw, segments, path, rows_per_file=rows_per_file)
    return read_snapshot(spark, path)


def latest_partition_read(spark: SparkSession, tables_dir: str, as_of: str | date = cards.AS_OF) -> DataFrame:
    """Only the snapshot partition of the day before ``as_of``.

    The equality on the partition column prunes every other folder before
    any file is opened.
    """
    snap = card_snapshot(spark, tables_dir)
    return latest_partition(snap, "anomesdia", as_of)


def partition_values_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date partition of the snapshot with its row count."""
    snap = card_snapshot(spark, tables_dir)
    return snap.groupBy("anomesdia").agg(F.count(F.lit(1)).alias("rows_in_partition"))


def exclude_status_filter(spark: SparkSession, tables_dir: str,
                          denied: tuple[str, ...] = ("05", "51", "91")) -> DataFrame:
    """Raw rows whose status is not on the deny-list; a null status is dropped too."""
    raw, _ = cards.read_card_tables(spark, tables_dir)
    return rules.exclude(raw, {"status_transacao": list(denied)})


def weekday_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's weekday number (1 = Sunday .. 7 = Saturday) of its wall-clock date."""
    raw, _ = cards.read_card_tables(spark, tables_dir)
    out = rules.extract_dayofweek(raw, {"data_transacao": "dia_semana"})
    return out.select("id_transacao", "data_transacao", F.col("dia_semana").cast("int"))


def snapshot_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering and leaving each snapshot rule, in contract order, from one scan.

    Each rule's outcome is a flag on the raw row; one aggregation counts all
    rules at once instead of one job per rule.
    """
    raw, segments = cards.read_card_tables(spark, tables_dir)
    has_client = F.col("client_id").isNotNull()
    accepted = F.coalesce(F.col("status_transacao").isin(C.ACCEPTED_STATUSES), F.lit(False))
    passed = has_client & accepted
    counts = cards.label_segments(raw, segments).agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(has_client).alias("n1"),
        F.count_if(passed).alias("n2"),
        F.count_if(passed & (F.col("subproduto") == F.lit(C.UNMAPPED_SEGMENT))).alias("erro"),
    )
    null_long = F.lit(None).cast("bigint")
    return counts.select(F.inline(F.array(
        F.struct(F.lit("remove_nulls").alias("regra"), F.col("n0").alias("entrada"),
                 F.col("n1").alias("saida"), null_long.alias("rotulados_erro")),
        F.struct(F.lit("include_only").alias("regra"), F.col("n1").alias("entrada"),
                 F.col("n2").alias("saida"), null_long.alias("rotulados_erro")),
        F.struct(F.lit("case_when").alias("regra"), F.col("n2").alias("entrada"),
                 F.col("n2").alias("saida"), F.col("erro").alias("rotulados_erro")),
    )))
