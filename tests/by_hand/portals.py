import json
import re
from collections import defaultdict
from html.parser import HTMLParser

MONTHS = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
NAMES = {
    "tipo_ocorrencia": "tipo|tipo de ocorrência|tipo de crime|ocorrência|crime",
    "municipio": "município|cidade|local",
    "regiao": "região|area",
    "periodo": "período|date",
    "quantidade": "qtd|total|valor|numero",
    "ano": "year",
    "mes": "mês|month",
}


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def all(self, *tags):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag in tags:
                    yield child
                yield from child.all(*tags)

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class HtmlTreeParser(HTMLParser):
    """Parse an HTML page into an element tree. Assumes every tag is closed."""

    def __init__(self, page):
        super().__init__()
        self.path = [Element("")]
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Element(tag, attrs))
        self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        if self.path[-1].tag == tag:
            self.path.pop()

    def handle_data(self, data):
        self.path[-1].children.append(data)


def arrived(downloads, *kinds):
    return [
        row for row in downloads if row["kind"] in kinds and row["http_status"] == 200
    ]


def find_elements(download, tag):
    return HtmlTreeParser(download["body"] or "").path[0].all(tag)


def extract_year(*texts):
    years = [
        int(year) for text in texts for year in re.findall("20[0-9][0-9]", text or "")
    ]
    return years[0] if years else None


def extract_bulletin_year(url, text):
    return (
        2023
        if re.search(r"23\.[0-9][0-9]_", url)
        else extract_year(url.split("/")[-1], text)
    )


def extract_semester(text):
    match = re.search(r"([12])º?\s*semestre|semestre\s*([12])", (text or "").lower())
    return match and int(match[1] or match[2])


def page_links(downloads):
    for page in arrived(downloads, "page"):
        anchors = [
            anchor for anchor in find_elements(page, "a") if "href" in anchor.attributes
        ]
        for link_no, anchor in enumerate(anchors, 1):
            yield page["fetch_id"], link_no, anchor.attributes[
                "href"
            ] or "", anchor.text().strip()


def _file_links(page, extensions, keywords):
    for _, link_no, href, text in page_links([page]):
        if any(ext in href.lower() for ext in extensions) and any(
            kw in f"{href} {text}".lower() for kw in keywords
        ):
            yield link_no, href, text, f"https://{page['portal']}{href}"


def bulletin_links(downloads):
    for page in downloads:
        first_seen = {}
        for link_no, href, text, full_url in _file_links(
            page, [".pdf"], ["boletim", "mensal", "indicador", *MONTHS]
        ):
            first_seen.setdefault(
                (
                    extract_bulletin_year(href, text),
                    full_url if href[0] == "/" else href,
                ),
                link_no,
            )
        yield from (
            (page["fetch_id"], year, url, link_no)
            for (year, url), link_no in first_seen.items()
            if year
        )


def bulletin_queue(downloads):
    keywords = ["boletim", "mensal", "indicador", "relatorio", *MONTHS]
    for page in downloads:
        links = [
            (extract_year(href, text), href if href[:4] == "http" else full_url)
            for _, href, text, full_url in _file_links(page, [".pdf"], keywords)
            if extract_year(href, text)
        ]
        for rank, (year, url) in enumerate(
            sorted(dict.fromkeys(links), key=lambda link: -link[0]), 1
        ):
            yield page["fetch_id"], rank, year, url, rank <= 2


def sheet_links(downloads):
    keywords = ["violencia", "domestica", "doméstica", "mulher", "feminicidio"]
    for page in downloads:
        for link_no, href, text, full_url in _file_links(
            page, [".xls", ".csv"], keywords
        ):
            url = full_url if href[0] == "/" else href
            yield page["fetch_id"], link_no, url, text, extract_year(
                text, href
            ), extract_semester(text)


def api_endpoints(downloads):
    pattern = (
        r"""(?:fetch\(|axios\.get\(|url:\s*|\.open\(['"]GET['"],\s*)(['"])(.*?)\1"""
    )
    defaults = [
        "api/dados",
        "api/estatisticas",
        "api/ocorrencias",
        "dados.json",
        "/api/seguranca/dados",
    ]
    for page in (
        page for page in arrived(downloads, "page") if page["body"] is not None
    ):
        paths = [
            path
            for script in find_elements(page, "script")
            for _, path in re.findall(pattern, script.text(), re.S)
        ]
        api_paths = [
            path
            for path in paths
            if re.search("api|dados|data|ocorrencia|estatistica", path.lower())
        ]
        root, base = "https://" + page["portal"], page["url"].rstrip("/") + "/"
        urls = {
            (root if path[0] == "/" else "" if path[:4] == "http" else base) + path
            for path in api_paths or defaults
        }
        yield from ((page["fetch_id"], url, not api_paths) for url in urls)


def _is_json(download):
    try:
        json.loads(download["body"] or "")
    except ValueError:
        return False
    return download["kind"] == "api"


class _JsonObject(dict):
    """A JSON object whose ``items()`` preserves duplicate keys."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.items = lambda: pairs


def json_fields(downloads):
    for response in filter(_is_json, arrived(downloads, "api")):
        doc = json.loads(response["body"], object_pairs_hook=_JsonObject)
        if isinstance(doc, dict):
            lists = [
                doc[key]
                for key in ("data", "dados", "results", "records", "items")
                if type(doc.get(key)) is list
            ]
            doc = lists[0] if lists and lists[0] else [doc]
        for row_no, record in enumerate(doc if isinstance(doc, list) else [], 1):
            for field_no, (key, value) in enumerate(
                record.items() if isinstance(record, dict) else [], 1
            ):
                if not isinstance(value, str | None):
                    value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
                yield response["fetch_id"], row_no, field_no, key.strip().lower(), value


def table_fields(downloads):
    for page in arrived(downloads, "page", "api"):
        for table_no, table in enumerate(
            [] if _is_json(page) else find_elements(page, "table"), 1
        ):
            rows, grid = list(table.all("tr")), {}
            for top, row in enumerate(rows):
                for cell in row.all("td", "th"):
                    left = min(x for x in range(len(grid) + 1) if (top, x) not in grid)
                    rowspan, colspan = (
                        int(cell.attributes.get(span, 1))
                        for span in ("rowspan", "colspan")
                    )
                    grid |= {
                        (top + y, left + x): cell.text().strip()
                        for y in range(rowspan)
                        for x in range(colspan)
                    }
            for y in range(1, len(rows)):
                for x in (x for top, x in grid if top == 0):
                    yield page["fetch_id"], table_no, y, x + 1, grid[
                        0, x
                    ].lower(), grid.get((y, x)) or None


def _number(text):
    match = re.fullmatch(r"([+-]?[0-9]{1,9})(\.[0-9]+)?", (text or "").strip())
    return match and int(match[1])


def normalised_records(downloads):
    records = {}
    json_rows = ((fetch_id, 0, *rest) for fetch_id, *rest in json_fields(downloads))
    for *key, _, name, value in [*json_rows, *table_fields(downloads)]:
        name = next(
            (
                canonical
                for canonical, aliases in NAMES.items()
                if name in aliases.split("|")
            ),
            name,
        )
        record = records.setdefault(tuple(key), {})
        record.pop(name, None)
        record[name] = value
    fetched_at_by_id = {row["fetch_id"]: row["fetched_at"] for row in downloads}
    for key, record in records.items():
        fallbacks = [
            value
            for name, value in record.items()
            if name not in ("ano", "mes") and _number(value) is not None
        ]
        record = {
            "quantidade": [*fallbacks, "1"][0],
            "ano": str(fetched_at_by_id[key[0]].year),
        } | record
        numbers = [
            _number(record["quantidade"]),
            _number(record["ano"]),
            _number(record.get("mes") or "0"),
        ]
        texts = [
            "Não especificado" if record.get(name) is None else record[name]
            for name in list(NAMES)[:4]
        ]
        yield *key, *texts, *numbers[:2], numbers[2] or None, None not in numbers


def _group_by_run(downloads):
    rows_by_run = {}
    for row in downloads:
        rows_by_run.setdefault(row["run_id"], []).append(row)
    for run_id, rows in rows_by_run.items():
        records_by_kind = {
            kind: list(normalised_records(arrived(rows, kind)))
            for kind in ("api", "page")
        }
        source = next(
            (kind for kind, records in records_by_kind.items() if records), None
        )
        yield run_id, rows, source, records_by_kind.get(source, [])


def loaded_records(downloads):
    for run_id, rows, _, records in _group_by_run(downloads):
        for *record, is_valid in records:
            (download,) = (row for row in rows if row["fetch_id"] == record[0])
            if is_valid:
                yield *record[:3], run_id, download["portal"], *record[3:], download[
                    "fetched_at"
                ]


def record_listings(downloads):
    for record in loaded_records(downloads):
        crime_type, municipality, _, _, _, year, month, _ = record[5:]
        matches = (
            municipality == "Zuveçaia",
            crime_type == "Roubo de carga",
            year == 2024,
            (year, month) == (2024, 1),
        )
        for variant, is_match in zip(
            ("municipality", "type", "year", "month"), matches, strict=True
        ):
            if is_match:
                yield variant, *record[:3], *record[4:]


def record_totals(downloads):
    quantities = defaultdict(list)
    for *_, crime_type, municipality, _, _, quantity, _, _, _ in loaded_records(
        downloads
    ):
        quantities["municipio", municipality].append(quantity)
        quantities["tipo_ocorrencia", crime_type].append(quantity)
    return [
        (*group_key, sum(values), len(values))
        for group_key, values in quantities.items()
    ]


def largest_records(downloads):
    ranked = sorted(
        loaded_records(downloads), key=lambda record: (-record[9], record[:3])
    )
    for rank, (
        *key,
        _,
        portal,
        crime_type,
        municipality,
        _,
        _,
        quantity,
        year,
        _,
        _,
    ) in enumerate(ranked[:100], 1):
        yield rank, *key, portal, crime_type, municipality, year, quantity


def validated_runs(downloads):
    for run_id, rows, source, records in _group_by_run(downloads):
        loaded = sum(record[-1] for record in records)
        failed = sum(
            row["kind"] in ("api", "page") and row["http_status"] != 200 for row in rows
        )
        yield run_id, source, len(records), loaded, len(records) - loaded, failed, (
            "success" if records else "no_data"
        )
