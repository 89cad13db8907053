"""Data contracts for the extraction output tables."""

from __future__ import annotations

from mirante.operators.structure import TableContract
from mirante.plans.crime.checks import TEXT_LIMITS
from mirante.plans.crime.tables import CRIMES
from mirante.plans.documents.history import HISTORY, DISPLAY_COLUMNS
from mirante.plans.portals.load import RECORDS
from mirante.plans.portals.records import RECORD_KEY
from mirante.sources.schemas import CRIME_RECORDS

GENERIC_RECORDS = TableContract(
    "dados_seguranca",
    RECORDS,
    RECORDS.schema,
    key=RECORD_KEY,
    text_limits={
        "tipo_ocorrencia": 200,
        "municipio": 200,
        "regiao": 100,
        "periodo": 100,
    },
)
RUN_HISTORY = TableContract(
    "historico_execucao",
    HISTORY,
    {name: HISTORY.schema[name] for name in DISPLAY_COLUMNS},
    key=["fetch_id"],
    text_limits={"tipo_dados": 100, "status": 50, "fonte": 500},
)
CRIME_ROWS = TableContract(
    CRIMES.name, CRIMES, CRIME_RECORDS, key=["tabela", "id"], text_limits=TEXT_LIMITS
)

DECLARATIONS = {
    contract.name: contract for contract in (GENERIC_RECORDS, RUN_HISTORY, CRIME_ROWS)
}
