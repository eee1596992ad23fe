"""Features of single payments, from what had happened up to their very instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeparse import wall_clock
from ledgerlens.operators.instants import MICROS_PER_DAY, from_micros, micros, with_spans
from ledgerlens.plans import contracts as C
from ledgerlens.plans import transfers
from ledgerlens.sources.tables import read_table

VELOCITY_DAYS = (1, 7, 30)


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Each card transaction as it was first delivered, if it has a client, an accepted status and a time.

    Later versions don't count: they weren't known when the payment had to be judged.
    """
    first = raw.groupBy("id_transacao").agg(F.min(F.struct(
        "data_carga", F.col("status_transacao").isNull().alias("sem_status"), "status_transacao",
        "client_id", "destino", "valor", "data_transacao")).alias("r")).select("id_transacao", "r.*")
    timed = first.withColumn("data_transacao", wall_clock("data_transacao"))
    return timed.where(F.col("client_id").isNotNull() & F.col("data_transacao").isNotNull()
                       & F.col("status_transacao").isin(C.ACCEPTED_STATUSES))


def velocity_features(payments: DataFrame, windows: Sequence[int] = VELOCITY_DAYS) -> DataFrame:
    """Number and sum of a client's earlier payments by window, the pause before this one, and whether the merchant is new.

    Payments at the same instant don't know of each other.
    """
    at = micros("data_transacao")
    met = F.min(at).over(Window.partitionBy("client_id", "destino"))
    timed = payments.select(
        "id_transacao", "client_id", "valor", at.alias("t"), F.when(F.col("destino").isNotNull(), at == met).alias("estabelecimentoNovo"),
        F.lit(1).alias("transacoes"), F.col("valor").alias("somaValor"))
    known = with_spans(timed, "client_id", "t", {f"ultimos{n}Dias": (-n * MICROS_PER_DAY, 0) for n in windows},
                       ["transacoes", "somaValor"], previous="anterior")
    return known.select(
        "id_transacao", "client_id", from_micros("t").alias("data_transacao"), "valor",
        *[f"ultimos{n}Dias_{c}" for n in windows for c in ("transacoes", "somaValor")],
        F.floor((F.col("t") - F.col("anterior")) / 1_000_000).alias("segundosDesdeAnterior"), "estabelecimentoNovo")


def transaction_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of its client when each card payment was made."""
    return velocity_features(first_deliveries(read_table(spark, tables_dir, "card_txn_raw")))


def pass_through(settled: DataFrame, hours: int = 24) -> DataFrame:
    """Per payee: how much of the money it receives it pays on within ``hours``.

    A received transfer is passed on if the payee's later payments within that time
    reach its amount. Each is judged alone. Payments to oneself don't count.
    """
    moved = settled.where("pagador != recebedor").select("id_fim_a_fim", "pagador", "recebedor", "valor", micros("data_hora").alias("t"))
    paid = moved.select(F.col("pagador").alias("documento"), "t", F.lit(1).alias("n"), F.col("valor").alias("soma"))
    received = moved.select("id_fim_a_fim", F.col("recebedor").alias("documento"), "valor", "t")
    # From the next instant through the last.
    later = {"depois": (1, hours * 3_600_000_000 + 1)}
    known = with_spans(received.unionByName(paid, allowMissingColumns=True), "documento", "t", later, ["n", "soma"],
                       asks=F.col("id_fim_a_fim").isNotNull())
    judged = known.withColumn("repassada", (F.col("depois_n") > 0) & (F.col("depois_soma") >= F.col("valor")))
    passed = F.sum(F.when(F.col("repassada"), F.col("valor")))
    found = judged.groupBy("documento").agg(
        F.count("*").alias("recebidas"), F.sum("valor").cast("decimal(28,2)").alias("somaRecebida"),
        F.count_if("repassada").alias("repassadas"), F.coalesce(passed, F.lit(0)).cast("decimal(28,2)").alias("somaRepassada"))
    return found.withColumn("parteRepassada", F.when(
        F.col("somaRecebida") > 0, F.col("somaRepassada").cast("double") / F.col("somaRecebida").cast("double")))


def transfer_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tax id, how much of the money it receives leaves again within a day."""
    return pass_through(transfers.transfers(spark, tables_dir))
