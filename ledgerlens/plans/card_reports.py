"""Card reports and small feature jobs over raw or eligible card rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import parse_metrics
from ledgerlens.functions.slices import window_dimension
from ledgerlens.functions.timeparse import wall_clock
from ledgerlens.operators.cube import feature_cube
from ledgerlens.plans import cards
from ledgerlens.plans.cards import AS_OF

RAW_COLUMNS = ["id_transacao", "client_id", "destino", "produto_origem", "data_transacao", "valor",
               "status_transacao", "ano", "mes", "dia", "data_carga"]

MONTH_WINDOWS = ["ultimo1mes", "ultimos3meses", "ultimos6meses", "ultimos12meses"]


def latest_version(df: DataFrame, key: str = "id_transacao", order: str = "data_carga") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Ties on ``order`` are broken by the other columns, so the winner is the
    same however the input is split into batches: merging day by day equals
    one pass over everything. The aggregate keeps one row per key and is
    combined map-side.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"__best.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def merge_latest(state: DataFrame, batch: DataFrame, key: str = "id_transacao",
                 order: str = "data_carga") -> DataFrame:
    """Fold a batch into the keyed current-version table."""
    return latest_version(state.unionByName(batch), key, order)


def transaction_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every card transaction (latest load day wins)."""
    raw, _ = cards.read_card_tables(spark, tables_dir)
    return latest_version(raw.select(*RAW_COLUMNS))


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: row count, distinct versions, statuses seen.

    Distinct rows are found by grouping on every column (nulls compare
    equal), then rolled up per id.
    """
    raw, _ = cards.read_card_tables(spark, tables_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy("id_transacao").agg(
        F.sum("__n").alias("linhas"),
        F.count(F.lit(1)).alias("versoes"),
        F.sort_array(F.collect_set("status_transacao")).alias("status_set"),
    )
    return per_id.where(F.col("linhas") > 1)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, rows more than one day late, and the largest lag."""
    raw, _ = cards.read_card_tables(spark, tables_dir)
    lag = F.datediff(F.col("data_carga"), F.to_date(wall_clock("data_transacao")))
    return raw.groupBy("data_carga").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(lag > 1).alias("atrasadas"),
        F.max(lag).cast("int").alias("max_atraso"),
    )


def merchant_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and transaction day: amount count, sum and distinct clients."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.with_time(cards.eligible_rows(raw, segments)).where(F.col("estabelecimento").isNotNull())
    # One row per client first, so a busy merchant's clients are never held in one set.
    per_client = rows.groupBy("estabelecimento", F.to_date("t").alias("dia"), "client_id").agg(
        F.count("valor").alias("n"), F.sum("valor").alias("soma"))
    return per_client.groupBy("estabelecimento", "dia").agg(
        F.sum("n").alias("countValor"), F.sum("soma").alias("somaValor"), F.count("client_id").alias("clientes"))


def client_weekday_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and weekday: eligible rows and their share of the client's rows.

    Counts are aggregated first; the per-client total is then a window over
    at most seven rows per client.
    """
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.with_time(cards.eligible_rows(raw, segments))
    per_day = rows.groupBy("client_id", F.dayofweek("t").cast("int").alias("dia_semana")).agg(
        F.count(F.lit(1)).alias("linhas")
    )
    total = F.sum("linhas").over(Window.partitionBy("client_id"))
    return per_day.withColumn("share", F.col("linhas") / total)


def monthly_window_features(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """Per client: count and sum of amounts over trailing 1, 3, 6 and 12 calendar months."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.feature_rows(raw, segments, as_of, lookback_days=366)
    dim = window_dimension("data_transacao", as_of, MONTH_WINDOWS)
    metrics = parse_metrics([{"count": ["valor", "countValor"]}, {"soma": ["valor", "somaValor"]}])
    return feature_cube(rows, ["client_id"], [dim], metrics)
