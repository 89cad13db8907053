import re
from collections import Counter

from tests.by_hand import portals
from tests.by_hand.portals import (
    MONTHS,
    arrived,
    extract_semester,
    extract_year,
    extract_bulletin_year,
)

LETTERS = "A-ZÀÁÂÃÄÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
NAME = LETTERS + LETTERS.lower() + r"\s"
DEATH_TYPES = "HOMICID|FEMINIC|LATROC|LESÃO|CONFRONTO"
DENYLIST_PATTERN = (
    "TOTAL|M[ÉE]DIA|ESTADO|SC|BOLETIM|MENSAL|INDICADOR|CVLI|TAXA|POR|MIL|HABITANTES|ANO|PER[ÍI]ODO|ROUBO|FURTO|"
    "HOMIC[ÍI]DIO|FEMINIC[ÍI]DIO|LATROC[ÍI]NIO|FONTE|DADOS|SEGURAN[ÇC]A|P[ÚU]BLICA|MORTE|CIVIL|LETAL|INTENCIONAL|"
    "CRIME|VIOLENT[OA]|N[ÚU]MERO"
)
LABELS = ("TOTAL", "SUBTOTAL", "MUNICÍPIO", "MUNICIPIO")
BULLETIN_TABLES = ("roubo", "furto", "mortes_violentas", "homicidio")


def _parse_month(name):
    aliases = [*enumerate(MONTHS, 1), *enumerate((month[:3] for month in MONTHS), 1)]
    by_name = [
        month
        for month, alias in aliases
        if alias in name.lower() or alias.replace("ç", "c") in name.lower()
    ]
    by_number = [
        int(digits)
        for digits in re.findall("[-_]([0-9][0-9])[-_.]", name)[:1]
        if 1 <= int(digits) <= 12
    ]
    return [*by_name, *by_number, None][0]


def _filter_text_cells(cells, longer_than=3):
    return [
        cell
        for cell in cells
        if len(cell) > longer_than and any(map(str.isalpha, cell))
    ]


def _last_integer(cells):
    return [0, *(int(cell) for cell in cells if re.fullmatch("[0-9]{1,9}", cell))][-1]


def _strip_separators(cells):
    return [re.sub("[.,]", "", cell) for cell in cells]


def _last_municipal_count(cells):
    return [
        0,
        *(
            int(cell)
            for cell in _strip_separators(cells)
            if re.fullmatch("[0-9]+", cell) and 0 < int(cell) < 100_000
        ),
    ][-1]


def _parse_heading(line):
    return next((crime for crime in ("furto", "roubo") if crime in line.lower()), None)


class DocumentReference:
    """Reference implementations of the document queries. Each public method is named after its query."""

    def __init__(self, downloads, locations, crimes):
        self.downloads = sorted(downloads, key=lambda row: row["fetch_id"])
        self.known = {row["city_name"].upper() for row in locations if row["city_name"]}
        self.crimes = crimes
        self.period = {
            fetch_id: (year, month)
            for fetch_id, _, year, month in self.bulletin_periods()
            if year
        }

    def bulletin_periods(self):
        for row in self.downloads:
            if row["kind"] == "bulletin":
                name = row["url"].split("/")[-1]
                yield row["fetch_id"], name, extract_bulletin_year(
                    row["url"], row["link_text"]
                ), _parse_month(name)

    def _pages(self, page_numbers=None):
        for bulletin in arrived(self.downloads, "bulletin"):
            for page_no, page in enumerate(bulletin["doc_pages"] or [], 1):
                if page_numbers is None or page_no in page_numbers:
                    yield (bulletin["fetch_id"], page_no), page or {}

    def _rows(self, page_no=None, header="", text="", first=2):
        for key, page in self._pages(page_no and [page_no]):
            for table_no, table in enumerate(page.get("cell_tables") or [], 1):
                rows = [
                    [cell.strip() for cell in row or [] if cell is not None]
                    for row in table or []
                ]
                if len(rows) > 1 and re.search(text, (page.get("text") or "").lower()):
                    if not header or any(
                        re.search(header, cell.lower()) for cell in rows[0]
                    ):
                        yield from (
                            ((*key, table_no, i), cells)
                            for i, cells in enumerate(rows, 1)
                            if i >= first
                        )

    def _lines(self, page_numbers):
        for (fetch_id, page_no), page in self._pages(page_numbers):
            section = "mortes_violentas" if page_no == 2 else None
            for line_no, line in enumerate((page.get("ocr_text") or "").split("\n"), 1):
                if page_no == 1:
                    section = _parse_heading(line) or section
                if fetch_id in self.period:
                    yield (fetch_id, page_no, line_no), line.strip(), section

    def state_totals(self):
        for (fetch_id, _, *position), cells in self._rows(1, first=1):
            matches = [
                crime
                for crime in ("roubo", "furto")
                if any(crime.upper() in cell.upper() for cell in cells)
            ]
            if len(matches) == 1 and _last_integer(_strip_separators(cells)):
                yield fetch_id, *position, matches[0], _last_integer(
                    _strip_separators(cells)
                )

    def death_rows(self):
        for (fetch_id, _, *position), cells in self._rows(2):
            texts, name = _filter_text_cells(cells), ""
            while texts and not name:
                name = re.sub(r"\s*\([^)]*[0-9][^)]*\)", "", texts.pop(0)).strip()
            types = [
                text
                for text in texts
                if re.search("homicidio|latrocinio|morte", text.lower())
            ]
            if name and _last_integer(cells):
                yield fetch_id, *position, name, [*types, "Morte violenta"][
                    0
                ], _last_integer(cells)

    def homicide_rows(self):
        for key, cells in self._rows(header="homicid", text="homic[ií]dio|feminicidio"):
            name, *remaining = _filter_text_cells(cells) or [None]
            types = [
                text
                for text in remaining
                if re.search("doloso|culposo|feminicidio", text.lower())
            ]
            if _last_integer(cells):
                yield *key, name, ["Homicídio", *types][-1], _last_integer(cells)

    def death_type_rows(self):
        for (fetch_id, _, *position), cells in self._rows(
            2, header="morte|violenta|homicid|cvli"
        ):
            texts = [
                text
                for text in _filter_text_cells(cells)
                if text.upper() not in (*LABELS, "CVLI")
            ]
            types = [text for text in texts if re.search(DEATH_TYPES, text.upper())]
            names = [text for text in texts if text not in types]
            if texts and _last_municipal_count(cells):
                yield fetch_id, *position, [*names, None][0], [
                    *types,
                    "Morte violenta",
                ][0], _last_municipal_count(cells)

    def header_load(self):
        crime_by_key = {
            key: crime
            for crime in ("furto", "roubo")
            for key, _ in self._rows(1, header=crime)
        }
        for key, cells in self._rows(1, header="roubo|furto"):
            names = [
                text
                for text in _filter_text_cells(cells, longer_than=2)
                if text.upper() not in LABELS
            ]
            if names and _last_municipal_count(cells) and key[0] in self.period:
                crime = crime_by_key[key]
                yield *key, crime, *self.period[key[0]], names[
                    0
                ], crime.title(), _last_municipal_count(cells)
        for fetch_id, table_no, row_no, *values in self.death_type_rows():
            if fetch_id in self.period:
                yield fetch_id, 2, table_no, row_no, "mortes_violentas", *self.period[
                    fetch_id
                ], *values

    def _verdict(self, name):
        if len(name) < 3:
            return "short"
        if name in self.known:
            return "known"
        if re.search(DENYLIST_PATTERN, name):
            return "denied"
        return (
            "contains_known" if any(city in name for city in self.known) else "unknown"
        )

    def _valid(self, name):
        return self._verdict(name.strip().upper()) in ("known", "contains_known")

    def judged_names(self):
        lines = (
            line
            for _, page in self._pages()
            for line in (page.get("ocr_text") or "").split("\n")
        )
        name_counts = Counter(
            re.split("[0-9]", line)[0].strip().upper()
            for line in lines
            if re.search("[0-9]", line)
        )
        return [
            (name, count, self._verdict(name), self._valid(name))
            for name, count in name_counts.items()
            if name
        ]

    def section_load(self):
        for key, line, section in self._lines([1, 2]):
            match = re.match(rf"([{NAME}]+)\s([0-9]+)", line)
            is_deaths_page = key[1] == 2
            if (
                not match
                or not section
                or not 0 < int(match[2]) < 10**9
                or (_parse_heading(line) and not is_deaths_page)
            ):
                continue
            name = match[1].strip()
            crime_type = "Morte violenta" if is_deaths_page else section.title()
            if name.upper() in ("TOTAL", "SUBTOTAL", "ESTADO", "SC") or (
                is_deaths_page and name.upper() == "CVLI"
            ):
                continue
            if is_deaths_page and re.search(DEATH_TYPES, name.upper()):
                name, crime_type = None, name
            yield *key, section, *self.period[key[0]], name, crime_type, int(match[2])

    def front_page_years(self):
        for key, line, section in self._lines([1, 2]):
            match = re.match(rf"([{NAME}]+)\s([0-9][0-9\s]*)", line)
            if match and self._valid(match[1]):
                for year, count in enumerate(
                    map(int, match[2].split()[:5]), self.period[key[0]][0] - 4
                ):
                    if 1 <= count <= 10_000:
                        yield *key, year, section or "roubo", match[1].strip(), count

    def homicide_years(self):
        for key, line, _ in self._lines(range(4, 12)):
            splits = [
                (line[:index], line[index + 1 :])
                for index, char in enumerate(line)
                if char.isspace()
            ]
            candidates = (
                split for split in splits if re.fullmatch(r"[0-9Oo)\s]+", split[1])
            )
            name, tail = next(
                (
                    split
                    for split in candidates
                    if re.fullmatch(f"[{NAME}'-]+", split[0])
                ),
                ("", ""),
            )
            counts = [
                int(digits)
                for digits in re.findall(
                    "[0-9]+", re.sub("[O)]", "0", tail.replace("O)", "0"))
                )
            ]
            if len(counts) >= 5 and self._valid(name):
                yearly_counts = enumerate(counts[:5], self.period[key[0]][0] - 4)
                yield from (
                    (*key, year, name.strip(), count)
                    for year, count in yearly_counts
                    if count < 10**9
                )

    def sheet_load(self):
        for sheet in arrived(self.downloads, "sheet"):
            grid = sheet["sheet_rows"] or []
            rows = [
                {
                    col_no: cell and cell.strip()
                    for col_no, cell in enumerate(row or [], 1)
                }
                for row in grid
            ]
            period = extract_year(
                sheet["link_text"], sheet["url"], "2025"
            ), extract_semester(sheet["link_text"])
            for row_no, row in enumerate(rows[1:], 2):
                for col_no, cell in list(row.items())[2:]:
                    match = re.fullmatch(r"([0-9]{1,9})(\.[0-9]+)?", cell or "")
                    title, subtitle = (
                        (header.get(col_no) or "").lower() for header in rows[:2]
                    )
                    months = [
                        month
                        for month, name in enumerate(MONTHS, 1)
                        if subtitle in (name, name[:3])
                    ]
                    months += [
                        month
                        for month, name in enumerate(MONTHS, 1)
                        if name[:3] in title
                    ] + [None]
                    if (
                        match
                        and int(match[1])
                        and (row[1] or "").lower() not in ("", "nan", "none")
                    ):
                        yield sheet["fetch_id"], row_no, col_no, *period, months[
                            0
                        ], row[1], row[2], int(match[1])

    def keyword_report(self):
        cities = [
            "ZUVEÇAIA",
            "PORTO DRULÉS",
            "SÃO FLEXIM",
            "XITRUPUÃ-MIRIM",
            "BRIZOFANO",
        ]
        for key, page in self._pages():
            text = page.get("text") or ""
            matched_cities = [city for city in cities if city in text.upper()]
            keywords = [
                word
                for word in ("ROUBO", "FURTO", "HOMICIDIO", "MUNICIPIO")
                if word in text.upper()
            ]
            if matched_cities or "MUNICIPIO" in keywords:
                preview_lines = [
                    line.strip() for line in text.split("\n")[:15] if line.strip()
                ]
                yield *key, ", ".join(matched_cities), ", ".join(keywords), "\n".join(
                    preview_lines
                )

    def structure_profile(self):
        for key, page in self._pages():
            tables = page.get("cell_tables") or []
            for table_no, table in enumerate(tables or [[]], 1 if tables else 0):
                widths = [len(row or []) for row in table or []]
                header = (
                    "|".join(cell or "" for cell in table[0])
                    if table and table[0] is not None
                    else None
                )
                sizes = (
                    len(tables),
                    len(widths),
                    [*widths, 0][0],
                    max(widths, default=0),
                )
                yield *key, table_no, *sizes, header, bool(page.get("text"))

    def sheet_columns(self):
        for sheet in arrived(self.downloads, "sheet"):
            header, *rows = [row or [] for row in sheet["sheet_rows"] or [[]]]
            for index, title in enumerate(header):
                non_empty = [
                    row[index] for row in rows if len(row) > index and row[index]
                ]
                distinct = sorted(set(non_empty))
                distinct_text = "|".join(distinct) if 0 < len(distinct) < 10 else None
                yield sheet["fetch_id"], index + 1, title, len(rows), len(
                    non_empty
                ), len(distinct), distinct_text

    def year_load(self):
        row_counts = Counter((row[0], row[4]) for row in self.front_page_years())
        row_counts += Counter((row[0], "homicidio") for row in self.homicide_years())
        for row in self.downloads:
            if row["fetch_id"] in self.period:
                counts = [
                    row_counts[row["fetch_id"], table] for table in BULLETIN_TABLES
                ]
                status = (
                    "sucesso"
                    if row["http_status"] == 200 and row["doc_pages"]
                    else "erro"
                )
                yield row["fetch_id"], row["url"], *self.period[
                    row["fetch_id"]
                ], status, *counts, sum(counts)

    def table_load(self):
        row_counts = Counter((row[0], row[3]) for row in self.state_totals())
        row_counts += Counter((row[0], "mortes_violentas") for row in self.death_rows())
        row_counts += Counter((row[0], "homicidio") for row in self.homicide_rows())
        months_by_portal_year = {}
        for row in self.crimes:
            if row["tabela"] in BULLETIN_TABLES:
                months_by_portal_year.setdefault(
                    (row["portal"], row["ano"]), set()
                ).add(row["mes"])
        for row in (row for row in self.downloads if row["fetch_id"] in self.period):
            year, month = self.period[row["fetch_id"]]
            loaded_months = months_by_portal_year.setdefault(
                (row["portal"], year), set()
            )
            status = "sucesso"
            counts = [row_counts[row["fetch_id"], table] for table in BULLETIN_TABLES]
            if month in loaded_months or (month is None and loaded_months):
                status, counts = "ignorado", [0] * 4
            elif row["http_status"] != 200 or row["doc_pages"] is None:
                status = "erro"
            elif any(counts):
                loaded_months.add(month)
            yield row["fetch_id"], row["portal"], row[
                "url"
            ], year, month, status, *counts, sum(counts)

    def _history(self):
        bulletin_results = {
            row[0]: ("boletim_mensal", row[5], row[-1]) for row in self.table_load()
        }
        inserted_counts = Counter(row[0] for row in self.sheet_load())
        for row in self.downloads:
            if row["kind"] == "sheet":
                is_valid = (
                    row["http_status"] == 200 and len(row["sheet_rows"] or []) >= 2
                )
                yield row, "violencia_domestica", (
                    "sucesso" if is_valid else "erro"
                ), inserted_counts[row["fetch_id"]]
            elif row["fetch_id"] in bulletin_results:
                yield row, *bulletin_results[row["fetch_id"]]

    def _summary(self, key_func):
        totals = {}
        for row, kind, status, inserted in self._history():
            totals.setdefault(key_func(row, kind), Counter()).update(
                {"files": 1, status: 1, "rows": inserted}
            )
        metrics = ("files", "sucesso", "ignorado", "erro", "rows")
        return [
            (*key, *(counts[metric] for metric in metrics))
            for key, counts in totals.items()
        ]

    def extraction_summary(self):
        return self._summary(lambda row, kind: (row["portal"], kind))

    def history_totals(self):
        def get_year(row):
            if row["kind"] == "bulletin":
                return self.period[row["fetch_id"]][0]
            return int(
                re.search("20[0-9]{2}", f"{row['link_text']} {row['url']} 2025")[0]
            )

        return self._summary(lambda row, kind: (kind, get_year(row)))

    def latest_history(self):
        entries = sorted(
            self._history(),
            key=lambda entry: (entry[0]["fetched_at"], entry[0]["fetch_id"]),
        )
        for rank, (row, kind, status, inserted) in enumerate(
            reversed(entries[-50:]), 1
        ):
            skipped = int(status == "ignorado")
            yield rank, row["fetch_id"], row["fetched_at"], status, kind, row[
                "url"
            ], inserted, skipped

    def download_plan(self):
        loaded = {
            (row["portal"], row["ano"], row["mes"])
            for row in self.crimes
            if row["tabela"] in BULLETIN_TABLES
        }
        loaded |= {(portal, year, None) for portal, year, _ in loaded}
        statuses_by_request = {}
        for row in self.downloads:
            statuses_by_request.setdefault(
                (row["run_id"], row["kind"], row["url"]), []
            ).append(row["http_status"])
        for page in self.downloads:
            bulletins = sorted(
                portals.bulletin_links([page]), key=lambda link: (-link[1], link[3])
            )
            files = [
                ("bulletin", url, year, _parse_month(url.split("/")[-1]))
                for _, year, url, _ in bulletins
            ]
            files += [
                ("sheet", url, year, None)
                for _, _, url, _, year, _ in portals.sheet_links([page])
            ]
            for plan_no, (kind, url, *period) in enumerate(files, 1):
                http_statuses = statuses_by_request.get((page["run_id"], kind, url), [])
                status = (
                    "downloaded"
                    if 200 in http_statuses
                    else "failed" if http_statuses else "pending"
                )
                if kind == "bulletin" and (page["portal"], *period) in loaded:
                    status = "skipped"
                yield page["fetch_id"], plan_no, page[
                    "portal"
                ], kind, url, *period, status

    def store_structure(self):
        max_lengths = {
            "tipo_ocorrencia": 200,
            "municipio": 200,
            "regiao": 100,
            "periodo": 100,
        }
        max_lengths |= {"tipo_dados": 100, "status": 50, "fonte": 500}
        tables = {
            "dados_seguranca": (
                "fetch_id table_no row_no run_id portal tipo_ocorrencia municipio regiao periodo quantidade ano mes "
                "data_coleta dados_brutos",
                list(portals.loaded_records(self.downloads)),
            ),
            "historico_execucao": (
                "status tipo_dados fonte fetch_id started_at registros_inseridos registros_ignorados",
                [
                    (status, kind, row["url"])
                    for row, kind, status, _ in self._history()
                ],
            ),
        }
        for table, (columns, rows) in tables.items():
            for index, column in enumerate(columns.split()):
                lengths = [len(row[index]) for row in rows if column in max_lengths]
                violation_count = sum(
                    length > max_lengths[column] for length in lengths
                )
                finding = "has_violations" if violation_count else "ok"
                yield "before", table, column, "missing_table", None, None, None
                yield "after", table, column, finding, len(rows), max(
                    lengths, default=None
                ), violation_count
