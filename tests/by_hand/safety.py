import csv
import io

# Header aliases for each field, in order of precedence.
HEADERS = [
    ["ano", "Ano"],
    ["mes", "Mês", "mês"],
    ["mes_ano", "Mês-Ano"],
    ["uf", "UF", "sigla_uf"],
    ["uf_nome", "UF Nome"],
    ["codigo_municipio", "Código Município"],
    ["municipio", "Município"],
    ["regiao", "Região"],
    ["tipo_crime", "Tipo Crime"],
    ["vitimas", "Vítimas", "vítimas"],
    ["ocorrencias", "Ocorrências", "ocorrências", "quantidade"],
    ["homicidio_doloso"],
    ["lesao_corp_morte"],
    ["latrocinio"],
    ["roubo_veiculo"],
    ["roubo_carga"],
    ["roubo_inst_financeira"],
    ["furto_veiculo"],
    ["estupro"],
]


def published_records(downloads, selected_resources):
    """Yield the expected producer records, without IDs, given the resource selected from each catalog."""
    latest_resources = {
        run_id: selection for _, run_id, *selection in sorted(selected_resources)
    }
    successful = [
        row for row in downloads if row["kind"] == "csv" and row["http_status"] == 200
    ]
    latest_files = {
        (row["run_id"], row["url"]): row
        for row in sorted(successful, key=lambda row: row["fetch_id"])
    }
    for run_id, (dataset, resource, _, url, level) in latest_resources.items():
        file = latest_files.get((run_id, url), {})
        buffer = io.StringIO(
            (file.get("body") or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [
            cells for cells in csv.reader(buffer, delimiter=";") if cells
        ] or [[]]
        for row_no, cells in enumerate(records, 1):
            record = dict(zip(header, cells + [None] * len(header), strict=False))
            values = [
                next((record[alias] for alias in aliases if alias in record), "")
                for aliases in HEADERS
            ]
            if level == "estado":
                values[5:8] = [None] * 3
            extracted_at = file["fetched_at"].isoformat(timespec="seconds")
            yield file[
                "fetch_id"
            ], row_no, f"ocorrencias_{level}", dataset, resource, level, *values, extracted_at
