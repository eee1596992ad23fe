"""The default contracts of the card feature store, as plain data.

These mirror the JSON contracts users write: a snapshot contract that cleans
raw card transactions, and one aggregation contract per view (customer,
merchant, customer-merchant pair). Jobs accept any contract of the same
shape; these are the ones the shipped jobs run.
"""

from __future__ import annotations


# Authorization codes of transactions that count (approved and its variants).
ACCEPTED_STATUSES = ["00", "10", "11", "85"]

# Product segments of card transactions, and the label of unmapped products.
SEGMENTS = ["debitoComAutenticacao", "debitoSemAutenticacao", "contactlessSemAutentificacao"]
UNMAPPED_SEGMENT = "erro"

# Trailing windows of the feature cube, in days.
WINDOW_DAYS = [7, 30, 90, 180, 270, 365]

# Calendar periods of the customer view.
CUSTOMER_PERIODS = ["diurno", "noturno", "finalSemana", "dia1A8", "dia9A16", "dia17A24", "dia25A31", "geral"]

# Amount bucket edges of the cluster metrics; the last bucket is "above 10000".
AMOUNT_EDGES = [0, 500, 1000, 2000, 3000, 5000, 7000, 10000]

SNAPSHOT_COLUMNS = ["client_id", "estabelecimento", "data_transacao", "valor", "anomesdia", "subproduto"]


def card_metrics() -> list[dict[str, list[str]]]:
    """The 32 metrics of every card view, in output order."""
    metrics: list[dict[str, list[str]]] = [
        {"countDistinct": ["estabelecimento", "countDistinctEstabelecimento"]},
        {"maximo": ["data_transacao", "maximoDataTransacao"]},
        {"minimo": ["data_transacao", "minimoDataTransacao"]},
        {"maximo": ["valor", "maximoValor"]},
        {"minimo": ["valor", "minimoValor"]},
    ]
    for lo, hi in zip(AMOUNT_EDGES[:-1], AMOUNT_EDGES[1:]):
        metrics.append({f"cluster{lo}A{hi}": ["valor", f"cluster{lo}A{hi}Valor"]})
    metrics.append({f"clusterBeyond{AMOUNT_EDGES[-1]}": ["valor", f"clusterAcima{AMOUNT_EDGES[-1]}Valor"]})
    metrics += [
        {"soma": ["valor", "somaValor"]},
        {"media": ["valor", "mediaValor"]},
        {"count": ["valor", "countValor"]},
        {"desvioPadrao": ["valor", "desvioPadraoValor"]},
        {"mediana": ["valor", "medianaValor"]},
    ]
    metrics += [{f"d{i}": ["valor", f"d{i}Valor"]} for i in range(1, 11)]
    metrics += [{f"q{i}": ["valor", f"q{i}Valor"]} for i in range(1, 5)]
    return metrics


def _dimensions(periods: list[str]) -> dict[str, list[dict[str, str]]]:
    return {
        "subproduto": [{s: "subproduto"} for s in SEGMENTS + ["geral"]],
        "janela": [{f"ultimos{n}Dias": "data_transacao"} for n in WINDOW_DAYS],
        "periodo": [{p: "data_transacao"} for p in periods],
    }


def aggregation_contract() -> dict:
    """Aggregation contract of the three card views."""
    return {
        "source": "debito",
        "aggregations": {
            "cliente": {
                "grouped_by": ["client_id"],
                "general": {"dimensions": _dimensions(CUSTOMER_PERIODS), "metrics": card_metrics()},
                "specific": False,
            },
            "estabelecimento": {
                "grouped_by": ["estabelecimento"],
                "general": {"dimensions": _dimensions(["geral"]), "metrics": card_metrics()},
                "specific": False,
            },
            "cliente_estabelecimento": {
                "grouped_by": ["client_id", "estabelecimento"],
                "general": {"dimensions": _dimensions(["geral"]), "metrics": card_metrics()},
                "specific": False,
            },
        },
        "writing": {
            "partitions": ["visao", "data_processamento"],
            "saving_format": "parquet",
            "saving_mode": "overwrite",
            "partitionOverwriteMode": "dynamic",
        },
    }


def snapshot_contract() -> dict:
    """Snapshot contract for raw card transactions; ``cards.label_segments`` adds ``subproduto``."""
    return {
        "source": "card",
        "sanitization": {
            "remove_nulls": ["client_id"],
            "include_only": {"status_transacao": list(ACCEPTED_STATUSES)},
        },
        "transformations": {
            "rename": {"destino": "estabelecimento"},
        },
        "extra_transformations": False,
        "writing": {
            "partitions": ["anomesdia", "subproduto"],
            "columns_to_keep": list(SNAPSHOT_COLUMNS),
            "saving_format": "parquet",
            "saving_mode": "overwrite",
            "partitionOverwriteMode": "dynamic",
        },
    }
