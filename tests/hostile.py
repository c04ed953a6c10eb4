"""Generator for small adversarial input tables full of edge cases.

All data is synthetic: names, addresses, numbers and the deliberately malformed text. Values are
sampled from tiny pools so that ties, duplicates and collisions are common.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from ardoise.sources import tables
from tests.support import (
    HEADER,
    make_arrow_table,
    write_input_file,
    money,
    make_word_rows,
)

TENANTS = [1, 1, 1, 2, 2, 3, -4]
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Bo\xa0Li",
    "Bo Li",
    'Foyer "X", Y',
    "Éa",
    "Éa",
    "李",
    "",
    "a/b\n",
]
KEYS = ["7", "007", "8", "9", "10", "11", "12"]
DATES = ["2024-03-01"] * 4 + [
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "2024-06-30",
]
LEDGER_DATES = DATES + [
    *(
        "2016-05-31",
        "2017-01-31",
        "2023-01-01",
        "2023-12-31",
        "2024-01-01",
        "2024-07-01",
    ),
    *(
        "2024-10-01",
        "2024-10-02",
        "2024-11-01",
        "2024-11-30",
        "2024-12-01",
        "2025-01-01",
    ),
    *("2024-3-1", "2024-03-01 ", "2024-03-01\n", "", "0001-01-01", "9999-12-31"),
]
LABELS = [
    *(
        "Vente 1",
        "Vente 2",
        "VENTE 01",
        "Vente",
        "Vente\t3 4",
        "Facture 1",
        'Inventer, "x"\\',
    ),
    *(
        "Paiement vente 1",
        "paiement vente 2",
        "Paiement",
        "Paiement avoir",
        "Paiement retour 2",
    ),
    *(
        "Retour 1",
        "Retour sur vente",
        "Avoir vente 2",
        "Savoir",
        "",
        "-",
        "- - x",
        "\xa0Vente ",
    ),
]
AMOUNTS = ["10,00"] * 4 + [
    "-10.00",
    "20,00",
    "30,00",
    "0,00",
    "-0,00",
    "999,99",
    "1000,00",
    "5,5",
]
BALANCES = [
    "0,00",
    "10,00",
    "20,00",
    "-10,00",
    "1 010,00",
    "1.020,00",
    "1\xa0020,00",
    "1020,00",
]
BALANCES += ["30.00", "40,00", "1 000 000 000 000,00", "1 000 000 000 000 000,00"]
STATED_BALANCES = [
    "10,00",
    "-20,00",
    "0,00",
    "0",
    "2.417,30",
    "2,417.30",
    "1 010,005",
    "",
    f"{10**15},0",
]
HEADERS = [HEADER, HEADER.upper(), f"\t{HEADER} final 5,00", f"x {HEADER}"]
HEADERS += [HEADER.replace(" ", " \xa0")]
CELLS = [
    "<b>Ana</b>",
    "Bo&nbsp;\nLi",
    "A &amp;lt; &lt;i&gt;",
    "&quot;&#39;&eacute;",
    "",
    "ana",
]
LEGEND = f'<table class="legend"><tbody><tr><th>x</th>{"<td>x</td>" * 4}</tr></tbody></table>'
DISCOUNTS = ["0", "0", "50", "100", "-1", "1e9", "0.1001"]
PRODUCTS = [
    "Sirop",
    " sirop\xa0",
    "Gel  A",
    "gel a",
    "Écran",
    " ",
    None,
    *"bcdefghijkl",
]

# The test session's time zone skips an hour on this night for daylight saving time.
BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 30)


class RowGenerator(Random):
    """Generates random rows for each input table."""

    def some(self, value, probability=0.85):
        return value if self.random() < probability else None

    def moment(self):
        seconds = 900 * self.randrange(12) + self.choice([0, 0, 0, 1, -1e-6])
        return BASE_TIMESTAMP + timedelta(seconds=seconds)

    def account(self):
        return {
            "tenant_id": self.choice(TENANTS),
            "nom": self.choice(NAMES + NAMES[:1] * 4),
        }

    def amount(self):
        return money(
            self.choice([0, 10, 10, -10, 20, -20, 30, 10.01, 12, 11, 9, 500, -0.01])
        )

    def url(self):
        key = self.choice(KEYS)
        return self.some(
            self.choice([f"x/customer/{key}/y"] * 6 + [f"/customer/{key}", "/home"])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def line(self):
        separator = self.choice([" "] * 6 + ["  ", "\xa0", "\t"])
        fields = [
            self.choice(DATES),
            self.choice(["- ", "- ", ""]) + self.choice(LABELS),
        ]
        fields += [self.choice(AMOUNTS), self.choice(BALANCES)]
        line_weights = {
            separator.join(fields) + self.choice(["", "", " "]): 40,
            f"Solde initial : {self.choice(STATED_BALANCES)}": 3,
            f"SOLDE FINAL {self.choice(STATED_BALANCES)}": 0.5,
            f"solde final et solde initial {self.choice(STATED_BALANCES)}": 0.3,
            "2024-03-01 Solde initial 10,00 20,00": 0.5,
            self.choice(HEADERS): 3,
        }
        return self.choices(list(line_weights), list(line_weights.values()))[0]

    def statement(self, statement_id):
        page_count = self.randint(1, 5)
        pages = [
            [self.line() for _ in range(self.randint(1, 9))] for _ in range(page_count)
        ]
        if self.some(True):
            pages[0].insert(0, HEADER)
        if self.some(True):
            pages[-1].append(f"Solde final : {self.choice(STATED_BALANCES)}")
        page_offset = self.choice([0, 0, 0, -3, 126])
        return [
            word
            | {
                "page_no": word["page_no"] + page_offset,
                "top_pos": word["top_pos"]
                + self.choice([0, 0.5, -0.5, 0.49] * 20 + [0.51, 1.5]),
            }
            for word in make_word_rows(statement_id, *pages)
        ]

    def request(self, request_id):
        start = self.choice(
            ["2017-01-01", "2024-03-01"] * 8 + ["2016-12-31", "2024-02-30", None]
        )
        invalid_ends = ["2025-03-10", "2020-01-01", "2024-3-1"]
        end = self.choice(["2025-03-09", "2024-03-01"] * 8 + invalid_ends)
        full_args = [self.some(self.account()["nom"]), start, end]
        return {
            "request_id": request_id,
            "tenant_id": TENANTS[request_id % len(TENANTS)],
            "requested_at": self.moment(),
            "choice": self.choice(["4"] * 9 + ["1", "4 ", None]),
            "args": self.choice(
                [full_args] * 10 + [None, [], [start], [start, end], [*full_args, "x"]]
            ),
        }

    def download(self, statement_id, request, directory):
        """Generate a download attempt for the request, usually for the requested customer."""
        account_key = (request["tenant_id"], (request["args"] or [None])[0])
        key = self.some(directory.get(account_key)) or self.choice(KEYS[:5])
        fetched_at = self.moment()
        start = date(2024, 1, 1) + timedelta(self.randrange(25))
        paths = [
            f"d/{key}/{key}_17.pdf",
            f"{key}/{key}_0.pdf",
            f"x{key}/{key}_1.pdf",
            "8/8_5.pdf",
        ]
        paths += [f"1{key}/{key}_1.pdf", f"{key}/{key}_{'1' * 14}.pdf", "8/8_5.pdf\n"]
        paths += ["", "a/", None]
        cutoff_boundary_times = [datetime(2025, 3, 1), datetime(2025, 2, 28, 23)]
        return {
            "statement_id": statement_id,
            "tenant_id": self.some(request["tenant_id"], 0.9) or 2,
            "request_id": request["request_id"],
            "client_key": key,
            "start_date": self.some(start),
            "end_date": self.some(start + timedelta(self.randint(-1, 4))),
            "http_status": self.choice([200] * 5 + [500, None]),
            "file_path": self.choice(paths),
            "size_bytes": self.choice([1000, 1000, 5000, 999, None]),
            "fetched_at": fetched_at,
            "landed_at": self.choice(
                [
                    fetched_at + timedelta(seconds=900),
                    self.moment(),
                    *cutoff_boundary_times,
                ]
            ),
        }

    def fetch(self, fetch_id):
        crawl_id = self.randrange(20)
        page_no = self.choice([1, 1, 1, 2, 2, 2, 3] * 3 + [0])
        cell_counts = [4, 5] * 8 + [3]
        rows = [
            f'<tr id="r">\n{self.some(f"<th scope=row>{self.choice(CELLS)}</th>", 0.95) or ""}'
            + "".join(
                f"<td>{self.choice(CELLS)}</td>"
                for _ in range(self.choice(cell_counts))
            )
            + "</tr>"
            for _ in range(self.randrange(12))
        ]
        invalid_page_labels = [page_no + 1, "…", "9" * 30, f"+{page_no}"]
        page_label = self.choice(
            [page_no] * 5 + [f"\n 00{page_no}", *invalid_page_labels]
        )
        html = (
            f'{self.choice(["", LEGEND])}<table class="customers">'
            "<thead><tr><th>Nom</th></tr></thead>"
            f'<tbody>{"".join(rows)}</tbody></table>{LEGEND}<span class="page-no">{page_label}</span>'
            f'<button class="next{self.some(" disabled", 0.7) or ""}">Suivant</button>'
        )
        return {
            "fetch_id": fetch_id,
            "tenant_id": [*TENANTS, 5, 5, 6][crawl_id % 10],
            "crawl_id": crawl_id,
            "page_no": page_no,
            "fetched_at": self.choice([BASE_TIMESTAMP, self.moment()]),
            "url": self.choice(["/customers"] * 7 + ["/LOGIN", "/login?next"]),
            "html": self.some(html, 0.95),
            "row_urls": self.some([self.url() for _ in range(self.randint(6, 12))]),
        }

    def listing_line(self, crawl_id, page_no, row_no):
        return {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "row_no": row_no,
            "tenant_id": self.some(TENANTS[crawl_id % len(TENANTS)], 0.95) or 3,
            "seen_at": self.moment(),
            "nom": self.choice(NAMES + ["Ana"] * 12),
            "email": self.choice(
                [None, "-", "-", "", " A@x.test", "a@x.test", f"{row_no}@x.test"]
            ),
            "telephone": self.choice(
                [None, "0000000000", "1234567", f"+999 00 00 0{crawl_id}"]
            ),
            "organisme": self.choice(
                [None, None, "\xa0", "Caisse  É", "caisse é", "UNKNOWN"]
            ),
            "immatriculation": self.choice(
                [None, "N/A", "Z-000", "z-é1", f"Z {crawl_id}{row_no}"]
            ),
            "url": self.url(),
        }

    def product_line(self):
        return {
            "date_text": self.some(self.choice(LEDGER_DATES)),
            "produit": self.choice(PRODUCTS),
            "quantite": self.some(
                Decimal(self.choice(["1", "1", "-1", "1.001", "2"])), 0.95
            ),
            "prix_unitaire": self.some(
                Decimal(self.choice(["10", "10", "20", "10.0101"])), 0.95
            ),
            "remise": self.some(Decimal(self.choice(DISCOUNTS))),
            "prix_unitaire_remise": self.some(
                Decimal(self.choice(["10", "10", "10.01"])), 0.95
            ),
            "total": self.some(self.amount()),
            "solde": self.some(self.amount()),
        }

    def product_row(self, row_id):
        row = self.product_line() | self.account() | {"row_id": row_id}
        return row | self.choice([{}] * 9 + [{"nom": None}])

    def batch(self, batch_id):
        entries = [
            self.some(
                self.product_line()
                | {"reference": self.some(self.choice(["1", "1", ""]))}
            )
            for _ in range(self.randrange(9))
        ]
        return self.account() | {
            "batch_id": batch_id,
            "made_at": self.choice([BASE_TIMESTAMP, self.moment()]),
            "solde_final": self.some(self.amount(), 0.6),
            "entries": self.some(entries),
        }

    def ledger_row(self, row_id):
        return self.account() | {
            "row_id": row_id,
            "date_text": self.choice(LEDGER_DATES + DATES),
            "reference": self.choice([None, None, "", "a,b", " x\r"]),
            "libelle": self.choice(LABELS + LABELS[:3]),
            "total": self.amount(),
            "solde": self.amount(),
        }


def write_adversarial_tables(data_dir: Path, seed: int) -> Path:
    """Write all input tables to ``data_dir``, using the legacy schema for the stored tables."""
    gen = RowGenerator(seed)
    accounts = [
        {"tenant_id": t, "nom": nom} for t in sorted(set(TENANTS)) for nom in NAMES
    ]
    logins = {1: "a.b@c.test", 2: "a_b@c.test", -4: "A.b@c.test", 5: " x@@y ", 7: ""}
    listing_keys = list(product(range(14), range(-1, 7), range(3)))
    requests = [gen.request(i) for i in range(70)]
    directory = {
        (account["tenant_id"], account["nom"]): gen.some(gen.choice(KEYS))
        for account in gen.sample(accounts, 36)
    }
    downloads = [
        gen.download(i, gen.choice(requests[:30]), directory) for i in range(120)
    ]
    rows_by_table = {
        tables.PHARMACIES: [
            {"tenant_id": t, "login_email": login} for t, login in logins.items()
        ],
        tables.REFRESH_REQUESTS: requests,
        tables.LISTING_PAGES: gen.with_copies([gen.fetch(i) for i in range(90)]),
        tables.DIRECTORY_LISTING: gen.with_copies(
            [
                gen.listing_line(*listing_key)
                for listing_key in gen.sample(listing_keys, 150)
            ]
        ),
        tables.STATEMENT_FILES: gen.with_copies(downloads),
        tables.STATEMENT_WORDS: gen.with_copies(
            [word for i in range(10, 130) for word in gen.statement(i)]
        ),
        tables.PRODUCT_BATCHES: gen.with_copies([gen.batch(i) for i in range(60)]),
        tables.CUSTOMER_KEYS: [
            {"tenant_id": tenant, "nom": nom, "client_key": key}
            for (tenant, nom), key in directory.items()
        ],
        tables.LEDGER_ROWS: [
            gen.ledger_row(row_id) for row_id in gen.sample(range(-99, 999), 600)
        ],
        tables.CLOSING_BALANCES: [
            account | {"solde": gen.amount()} for account in gen.sample(accounts, 30)
        ],
        tables.PRODUCT_ROWS: [gen.product_row(i) for i in range(200)],
    }
    newer_columns = {
        tables.CUSTOMER_KEYS: ["crawl_id"],
        tables.LEDGER_ROWS: ["statement_id", "seq"],
        tables.CLOSING_BALANCES: ["stated", "delivered"],
        tables.PRODUCT_ROWS: ["batch_id", "entry_no", "reference"],
    }
    for table, rows in rows_by_table.items():
        write_input_file(
            data_dir,
            table,
            make_arrow_table(table, rows).drop_columns(newer_columns.get(table, [])),
        )
    return data_dir
