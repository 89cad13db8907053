"""Small input tables dominated by edge cases: nulls, ties, duplicates, ragged arrays and malformed text.

All data is synthetic, including the corrupted documents and OCR errors.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from mirante.sources.schemas import DAILY_VARIABLES, HOURLY_VARIABLES

NBSP = "\N{NO-BREAK SPACE}"
NAMES = ["Ana", "Ana", "ana", "Ana ", "Zé", "", None, 'a "b", c\r\nd', "x" * 300]
CITIES = [
    "Porto Drulés",
    "Zuveçaia",
    "São Flexim",
    "Itá",
    "Ipê d'Oeste",
    "Rio-Mirim",
    "Bo",
    "",
    None,
]
PLACES = [
    "Zuveçaia",
    "PORTO DRULÉS",
    "Nova Itá",
    "Itá",
    "Ipê d'Oeste",
    "Rio-Mirim",
    "Total Itá",
    "Cabo O",
    "Xyz",
    "SC",
]
LABELS = [
    "TOTAL",
    "subtotal",
    "Município",
    "CVLI",
    "Estado",
    "Roubo",
    "FURTO",
    "roubo e furto",
    "Homicidio doloso",
]
PARENTHESIZED_LABELS = ["(ano 2020)", "Itá (2 - 6) (sul)"]
CRIME_TYPES = [
    "Homicídio",
    "Latrocinio",
    "Lesão",
    "morte súbita",
    "Feminicidio",
    "culposo",
    *PARENTHESIZED_LABELS,
]
NUMERIC_STRINGS = [
    "0",
    "7",
    "007",
    "12",
    "1.204",
    "1,5",
    "2.7",
    "0.4",
    "-1",
    "10001",
    "99999",
    "100000",
    "1234567890",
    "٣",
]


class EdgeCaseGenerator:
    """Seeded test data generator. Each public method generates rows for the input table of the same name."""

    def __init__(self, seed):
        self._random = random.Random(seed)

    def _any(self, *choices):
        return self._random.choice(choices)

    def _number(self, low, high, null_rate=0.0):
        return (
            None
            if self._random.random() < null_rate
            else self._random.randint(low, high)
        )

    def _decimal(self, low, high, null_rate=0.1):
        quarters = self._number(4 * low, 4 * high, null_rate)
        return None if quarters is None else Decimal(quarters) / 4

    def _some(self, factory, max_size, null_rate=0.0):
        count = self._number(0, max_size, null_rate)
        return None if count is None else [factory() for _ in range(count)]

    def _day(self):
        return self._any(
            None,
            date(1999, 1, 1),
            date(2032, 1, 1),
            *(date(2024, 1, day) for day in range(1, 7)),
        )

    def _word(self):
        return self._any("a", "a", "b", "B", None)

    def dim_produto(self):
        for key in range(1, 41):
            validity = (
                self._day(),
                self._any(None, self._day()),
                self._any(True, True, False, None),
            )
            yield 3 * key, self._number(
                1, 14, 0.1
            ), self._word(), self._word(), *validity

    def dim_canal(self):
        return [
            (
                key,
                self._number(1, 9, 0.1),
                self._any(*NAMES),
                self._word(),
                self._word(),
            )
            for key in range(1, 16)
        ]

    def dim_cliente(self):
        for key in range(1, 21):
            name = self._any("Rede Truzavira Comércio", *NAMES)
            yield key, self._number(1, 4, 0.1), name, None, self._word(), self._any(
                "", None, "y" * 51
            ), "Verdália"

    def dim_alteracoes(self):
        for change_id in self._random.sample(range(-50, 5000), 400):
            product = self._number(1, 15, 0.05), self._word(), self._word()
            dimension = self._any(*["produto"] * 12, "canal", "outra")
            yield change_id, dimension, *product, self._number(
                1, 10, 0.1
            ), self._word(), self._day()

    def fato_venda(self):
        days = [0, 1, 1096, 1097, 1098, 1130, 4017, 4018]
        keys = {
            (
                3 * self._number(1, 42),
                self._number(1, 21),
                self._number(1, 16),
                self._any(*days),
            )
            for _ in range(900)
        }
        return [
            (*key, self._any(0, -1, 3, 2**31 - 1), self._decimal(-9, 9, 0) / 25)
            for key in sorted(keys)
        ]

    def venda_carga(self):
        for row_id in range(400):
            natural_keys = (
                self._number(1, 15, 0.05),
                self._number(1, 5, 0.05),
                self._number(1, 3, 0.05),
            )
            yield row_id, *natural_keys, self._day(), self._number(
                -1, 3, 0.05
            ), self._decimal(-5, 5, 0.05)

    def part(self):
        return [(key, self._word(), self._word()) for key in (9, -2, 5)]

    def customer(self):
        return [(key, self._word(), self._word()) for key in (4, 1, 2)]

    def supplier(self):
        return [(key, self._word()) for key in (8, 7)]

    def orders(self):
        timestamps = [
            None,
            datetime(1999, 12, 31, 23, 59),
            datetime(2000, 1, 1),
            datetime(2000, 3, 1, 8),
        ]
        return [
            (key, self._number(1, 4, 0.1), self._any(*timestamps)) for key in range(20)
        ]

    def lineitem(self):
        for _ in range(500):
            keys = (
                self._number(0, 21),
                self._number(1, 2, 0.3),
                self._any(9, -2, 5, 6, None),
                self._any(7, 8, 8, None),
            )
            yield *keys, self._any(2.5, -2.5, 1.0, 3e9, float("nan"), None), self._any(
                1.005, -0.125, 7.0, 1e8, None
            )

    def _site(self):
        return self._any(
            "site_0",
            "site_0",
            "SITE_0",
            "joaçaba",
            *(f"site_{index}" for index in range(6)),
        )

    def weather_locations(self):
        for index, city in enumerate([*CITIES, "Zuveçaia"]):
            location = {
                "city_name": city,
                "state_code": self._word(),
                "region": self._word(),
            }
            yield {"location_id": f"site_{9 - index}", **location}

    def weather_daily(self):
        for copy_id in self._random.sample(range(9000), 1500):
            day = date(2024, 4, 30) - timedelta(self._number(0, 130))
            extracted_at = datetime.combine(day, datetime.min.time()) + timedelta(
                hours=self._any(20, 20, 21, 45)
            )
            sunrise = extracted_at.replace(hour=6)
            synced_at = extracted_at + timedelta(self._any(0, 0, 40))
            row = {
                "copy_id": copy_id,
                "extracted_at": extracted_at,
                "synced_at": synced_at,
            }
            row |= {
                "location_id": self._site() if copy_id % 50 else None,
                "obs_date": day if copy_id % 51 else None,
            }
            if copy_id % 3:
                row |= {
                    "temperature_2m_max": self._decimal(15, 47),
                    "temperature_2m_min": self._decimal(-2, 20),
                }
                row |= {
                    "precipitation_sum": self._any(
                        Decimal(0), self._decimal(-1, 25), self._decimal(0, 160)
                    )
                }
                row |= {
                    "wind_speed_10m_max": self._decimal(0, 95),
                    "uv_index_max": self._decimal(-1, 12),
                }
                row |= {
                    "sunrise": sunrise,
                    "sunset": sunrise + timedelta(minutes=3 * self._number(190, 290)),
                }
                row |= {
                    "latitude": self._decimal(-1, 0),
                    "rain_sum": self._decimal(0, 1),
                }
            yield row

    def _block(self, timestamps, variables):
        def make_reading(name):
            if name.startswith("sun"):
                return self._any(
                    "2024-04-30T06:10", "2024-04-30 06:10", "2024-04-30T25:00", 5, None
                )
            return self._any(
                0,
                1,
                2.5,
                -2.5,
                1.005,
                61,
                117.995,
                999.995,
                3e9,
                None,
                *self._any((), (), ("n/d", "7")),
            )

        block = {
            "time": self._some(
                lambda: self._any(*timestamps, *timestamps, "soon", None), 4
            )
        }
        for name in self._random.sample(
            list(variables), self._number(4, len(variables))
        ):
            block[name] = [
                make_reading(name)
                for _ in range(len(block["time"]) + self._any(*[0] * 60, 1, -1))
            ]
        return self._any(*[block] * 12, None, 3, {**block, "rain_sum": "none"})

    def weather_payloads(self):
        for payload_id in self._random.sample(range(900), 120):
            body = {
                "latitude": self._any(-20.1234565, 7, 1000, None),
                "longitude": self._any(-50, None),
            }
            body |= {
                "elevation": self._any(3.5, None),
                "timezone": self._any("UTC", None),
            }
            body["daily"] = self._block(
                ["2024-02-24", "2024-02-30", "2024-04-30", "2024-05-01"],
                DAILY_VARIABLES,
            )
            body["hourly"] = self._block(
                ["2024-03-10T02:30", "2024-04-30T01:00", "2024-04-30"], HOURLY_VARIABLES
            )
            text = json.dumps(body)
            fetched = datetime(2024, 5, 1, 12) + timedelta(self._number(-1, 1))
            invalid = [text[:-9], text + "}", f"[{text}]", "null", "", None]
            yield payload_id, self._site(), fetched, self._any(
                *[200] * 9, 429, None
            ), self._any(*[text] * 24, *invalid)

    def safety_messages(self):
        for offset in self._random.sample(range(2000), 400):
            record = {
                "id": self._any("a", "A", "b", "", None, 7, str(offset)),
                "uf": self._any("KO", "", None),
            }
            record |= {
                "granularidade": self._any("municipio", "estado", "Estado", None),
                "extra": [1, {"id": 2}],
            }
            record |= {
                "mes": self._any("03", 3, " 3 ", "março"),
                "vitimas": self._any("5", "-5", "1234567890"),
            }
            record |= self._any(
                {}, {"ocorrencias": "2", "municipio": "Itá", "estupro": "1"}
            )
            text = json.dumps(record, ensure_ascii=self._any(True, False))
            invalid = [
                text[:-1],
                text + " x",
                text.replace('"', "'"),
                f"[{text}]",
                "{}",
                "null",
                "42",
                "",
                None,
            ]
            sent_at = datetime(
                2025, 3, self._any(9, 15, 16, 23, 24), self._any(0, 2), self._any(0, 59)
            )
            message = (
                offset,
                self._any("t", "T"),
                sent_at,
                self._any(*[text] * 30, f" {text}\n", *invalid),
            )
            yield from [message] * self._any(1, 1, 1, 2)

    def crime_records(self):
        tables = [
            "roubo",
            "mortes_violentas",
            "homicidio",
            "violencia_domestica",
            "Roubo",
        ]
        for row_id in range(150):
            row = {
                "id": row_id,
                "tabela": self._any(*tables),
                "portal": self._any(*["c.example"] * 20, "a.example"),
            }
            row |= {
                "ano": self._any(0, 999, 2024, 2024),
                "semestre": self._any(1, None),
            }
            row |= {"mes": self._number(0, 3, 0.2)}
            row |= {
                "municipio": self._any(*NAMES, *PLACES),
                "regiao": self._any("Norte Alto", "norte alto", "", None),
            }
            row |= {
                "tipo": self._any(*NAMES, '""', "#x", "a\rb", "\\", '\\"', "\n"),
                "tipo_registro": self._word(),
            }
            yield row | {
                "quantidade": self._any(None, 0, 2, -1, 2**31 - 1),
                "fonte": self._any("", "f" * 501, None),
            }

    def _address(self):
        prefix = self._any("/", "/2021/", "docs/", "https://m2019.example/")
        stem = self._any(
            "boletim",
            "Relatorio",
            "sumario",
            "mulher",
            "x",
            "23.05_",
            "MARÇO",
            "marco-abril",
        )
        return (
            prefix
            + stem
            + self._any("", "_2024_02", "-2024-13-01", "2025")
            + self._any(".pdf", ".PDF?a=1", ".xlsx")
        )

    def _caption(self):
        return self._any(
            "",
            "Mensal 2024",
            "2º Semestre",
            f"semestre{NBSP}1 de 2022",
            "Violência doméstica",
            "março",
        )

    def _html_table(self):
        def make_cell():
            span = self._any(*[""] * 6, ' colspan="2"', " ROWSPAN=2")
            text = self._any(
                "Ano",
                "MÊS",
                "total",
                "Qtd",
                "local",
                "",
                " <b>S&atilde;o</b>&nbsp;",
                *NUMERIC_STRINGS,
            )
            return f"<td{span}>{text}</td>"

        return f"<TABLE>{''.join(self._some(lambda: '<tr>' + ''.join(self._some(make_cell, 4)) + '</tr>', 4))}</table>"

    def _markup(self):
        url, link_text = self._address(), self._caption()
        request = self._any(
            "fetch('/api/x')",
            'url: "Dados/1"',
            ".open(\"GET\",'http://d/data')",
            "fetch( '/api')",
            "url:''",
        )
        return self._any(
            f'<a href="{url}">{link_text}</a>',
            f"<A title='a > b' data-href=no HREF = '{url}&amp;b=2'><i>{link_text}</i>&nbsp;</A>",
            f"<a href={url}> {link_text} &lt;1&gt;<!-- 2020 --></a><a name=x>href</a><a href>empty</a>",
            f'<!-- <a href="{url}">old</a> <script>{request}</script> {self._html_table()} -->',
            f"<script>{request}; var s = '<a href=\"{url}\">x</a>';</script>",
            f'<p title="<a href=x>">1 < 2 {request}</p><abbr href="{url}">no</abbr>',
            self._html_table(),
        )

    def _api_body(self):
        def make_record():
            keys = self._random.sample(
                [
                    "Ano",
                    "year",
                    " MÊS ",
                    "total",
                    "Qtd",
                    "cidade",
                    "crime",
                    "casos",
                    "data",
                ],
                3,
            )
            values = [
                None,
                "",
                " 8 ",
                "+3",
                0,
                2.7,
                -4,
                True,
                "n/d",
                "Itá",
                {"k": [1, "é"]},
                12345678901,
            ]
            return self._any(
                *[{key: self._any(*values) for key in keys}] * 6, {}, None, '{"a": 1}'
            )

        records = self._some(make_record, 4)
        document = self._any(
            records,
            make_record(),
            {"items": records, "data": self._any([], "[1]", records[:1])},
            5,
        )
        return self._any(
            *[json.dumps(document)] * 5,
            json.dumps(document)[:-1],
            self._html_table(),
            None,
        )

    def _cell(self):
        text = self._any(
            *self._any(PLACES, LABELS, CRIME_TYPES, NUMERIC_STRINGS, NUMERIC_STRINGS),
            None,
            "",
        )
        return text and self._any(text, text, f"{NBSP}{text}\t")

    def _line(self):
        numbers = self._some(
            lambda: self._any(
                *NUMERIC_STRINGS, *["3", "15"] * 9, "O", "O)", "2O", ")", "o", "4%"
            ),
            9,
        )
        return self._any(" ", NBSP, "  ").join(
            [self._any(*PLACES, *PLACES, *LABELS, *CRIME_TYPES, ""), *numbers, "\r"]
        )

    def _page(self):
        def make_table():
            header = [
                self._any("Roubos", "furtos", "Mortes", "Homicidios", "CVLI", None),
                self._cell(),
            ]
            return self._any(
                *[[header, *self._some(lambda: self._some(self._cell, 5, 0.05), 6)]]
                * 9,
                [],
                [None],
                None,
            )

        text = self._any(
            "HOMICÍDIO",
            "Feminicidio\n\n por municipio ",
            "Zuveçaia: roubo\n" * 17,
            "",
            None,
        )
        ocr = self._some(self._line, 14, 0.1)
        page = {
            "text": text,
            "ocr_text": ocr and "\n".join(ocr) or None,
            "cell_tables": self._some(make_table, 3, 0.1),
        }
        return self._any(*[page] * 15, None)

    def _sheet(self):
        def make_title():
            return self._any(
                "Jan/24",
                "Outros",
                "dez-fev",
                " MARÇO ",
                "marco",
                "abr",
                "Total",
                "nan",
                None,
            )

        rows = self._some(lambda: self._some(self._cell, 7, 0.05), 12)
        return self._any(
            *[[self._some(make_title, 6, 0.05), self._some(make_title, 6, 0.05), *rows]]
            * 6,
            rows[:1],
            None,
        )

    def _catalog(self):
        def make_resource():
            name = self._any("Municipal", "Município", None)
            url = self._any(*["u1", "u2"] * 4, "", None)
            resource_id = self._any("r", 7, None)
            file_format = self._any(*["CSV", "csv"] * 3, " CSV")
            return {"id": resource_id, "name": name, "format": file_format, "url": url}

        key = self._any("d", None)
        resources = [*self._some(make_resource, 3), self._any(None, 1), make_resource()]
        text = json.dumps({"id": key, "resources": resources})
        return self._any(*[text] * 9, text[:-1], '{"resources": 3}', None)

    def _csv(self):
        def make_line(*cells):
            return ";".join(self._some(lambda: self._any(*cells), 5)) + self._any(
                "\n", "\r\n"
            )

        header = make_line(
            "uf",
            "UF",
            '"Ano"',
            "Mês",
            "quantidade",
            "Ocorrências",
            "Município",
            "estupro",
            " uf",
        )
        records = self._some(
            lambda: make_line(
                "1", "1", " 2 ", "", '""', '"a;""b""\r\nc"', 'x"y', '"p"q'
            ),
            6,
        )
        return (
            self._any("", "\N{BYTE ORDER MARK}")
            + header
            + "".join(records)
            + self._any("", "", "9", '"open;\n')
        )

    def portal_fetches(self):
        content_factories = {
            "page": lambda: {
                "body": self._any(*["".join(self._some(self._markup, 12))] * 9, None)
            },
            "api": lambda: {"body": self._api_body()},
            "bulletin": lambda: {
                "doc_pages": self._some(self._page, self._any(5, 5, 13), 0.1)
            },
            "sheet": lambda: {"sheet_rows": self._sheet()},
            "catalog": lambda: {"body": self._catalog()},
            "csv": lambda: {"body": self._csv(), "url": self._any("u1", "u2")},
        }
        for fetch_id in self._random.sample(range(5000), 500):
            kind = self._any(*content_factories, "bulletin", "csv")
            run_id = self._number(1, 40)
            row = {
                "fetch_id": fetch_id,
                "run_id": run_id,
                "portal": "ab"[run_id % 2] + ".example",
                "kind": kind,
            }
            row |= {
                "url": self._address() + self._any(*[""] * 9, "//"),
                "link_text": self._any(self._caption(), None),
            }
            row |= {
                "fetched_at": datetime(
                    2026, 1, self._number(1, 3), 0, 0, 0, self._any(0, 900_000)
                )
            }
            yield row | {
                "http_status": self._any(*[200] * 12, 404, None)
            } | content_factories[kind]()
