"""Small source tables of edge-case rows. All names, addresses and malformed lines are synthetic test data.

Values are sampled from short lists so that ties, duplicates and orphaned foreign keys are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from cupel.datasets import ORDER_LINE_COLUMNS
from cupel.functions.csv_records import BYTE_ORDER_MARK

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " edge ",
        "NULL",
        "null",
        "a,b",
        '"',
        '""',
        '12" pole',
        '"quoted"',
        "back\\",
        '\\"',
        "#note",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
        "\n",
        "tab\there",
        "no\N{NO-BREAK SPACE}break",
        "-lead",
        "A-b c-D",
    ),
    *(
        "Çà",
        "çà",
        "\N{CANOE}",
        "\N{FULLWIDTH TILDE}",
        BYTE_ORDER_MARK + "x",
        "\N{KELVIN SIGN}",
        "k",
    ),
]
UNPARSABLE_DATES = [
    *(
        None,
        "",
        "n/a",
        "2/30/2023",
        "7/4/23",
        " 1/1/2023",
        "1/1/2023 ",
        "1/1/2023\n",
        "2023-1-01",
        "2023-02-29",
    ),
    *(
        "1/1/0000",
        "0000-01-01",
        "13/1/2023",
        "001/1/2023",
        "2023-01-01T00:00",
        "+2023-01-01",
        "١/١/2023",
    ),
]
EDGE_CASE_DATES = [
    "1/1/0001",
    "12/31/9999",
    "10/10/1582",
    "0999-03-04",
    "02/29/2024",
    "1/1/2000",
]
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
HEADER = ",".join(ORDER_LINE_COLUMNS)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _TableGenerator(seed)
    sales = generator.with_copies([generator.sale() for _ in range(1200)])
    sales += [
        (*row[:8], generator.choice([2023, 2024]), generator.moment())
        for row in generator.sample(sales, 60)
    ]
    lines = generator.upload_lines()
    return {
        "raw_sales": sales,
        "raw_returns": generator.with_copies(
            [generator.return_of(generator.choice(sales)) for _ in range(300)]
        ),
        "raw_customers": [generator.customer(key) for key in range(-2, 90)],
        "customer_updates": generator.with_copies(
            [generator.update(update_id) for update_id in range(400)]
        ),
        "raw_products": [generator.product(key) for key in (*range(-1, 45), LONG_MAX)],
        "raw_calendar": [
            (text,)
            for text in sorted({generator.date_text() or "" for _ in range(300)})
        ],
        "raw_categories": [(1, "Tents"), (2, ""), (3, "Tents"), (4, ' a,"b" ')],
        "raw_subcategories": [
            (key, generator.choice(EDGE_CASE_TEXTS[1:]), generator.choice([1, 2, 3, 9]))
            for key in range(8)
        ],
        "raw_territories": [
            (key, *generator.choices(["", "North", "north", "a,b"], k=3))
            for key in range(9)
        ],
        "ingest_manifest": [
            ("exports/raw_calendar.csv", "Days", "days.txt"),
            ("exports/raw_categories.csv", "Lists", "categories.csv"),
            ("exports/raw_subcategories.csv", "Lists", "subcategories.csv"),
            ("exports/raw_customers.csv", "People [all] 100%", "people.csv.gz"),
            ("exports/raw_products.csv", "Sales_catalogue", "products"),
            ("exports/raw_returns.csv", "Returns*", "returns.csv"),
            ("exports/raw_sales_2022.csv", "Old orders", "lines.cvs"),
            ("exports/raw_sales_2024.csv", "Sales_2024", "lines.csv"),
            ("exports/raw_sales_2031.csv", "Sales_2031", "lines.csv"),
            ("exports/RAW_TERRITORIES.csv", "Places", "places.csv"),
        ],
        "upload_lines": lines,
        "upload_manifest": generator.upload_manifest(
            sorted({line[0] for line in lines})
        ),
    }


class _TableGenerator(random.Random):
    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def day(self) -> date:
        boundary_dates = [
            date(2022, 10, 1),
            date(2023, 1, 1),
            date(2023, 7, 1),
            date(2024, 1, 1),
            date(2024, 7, 1),
        ]
        return self.choice(boundary_dates) + timedelta(
            self.choice([-29, -28, -7, -1, 0, 0, 1, 3, 7, 30, 60, 179, 180])
        )

    def date_text(self) -> str | None:
        day = self.day()
        formatted = self.mostly(
            f"{day.month}/{day.day}/{day.year}", day.isoformat(), f"{day:%m/%d/%Y}"
        )
        return self.mostly(formatted, *UNPARSABLE_DATES, *EDGE_CASE_DATES)

    def moment(self) -> datetime:
        midnight = datetime.combine(self.day(), datetime.min.time())
        dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
        return self.mostly(
            midnight + timedelta(microseconds=self.choice([-1, 0, 0, 1])),
            dst_gap_timestamp,
        )

    def sale(self) -> tuple:
        order_number = f"{self.mostly('SO', 'TO', 'so', 'WEB')}{self.randrange(160)}{self.mostly('', '-S2', '-s', ' ')}"
        return (
            self.mostly(order_number, *EDGE_CASE_TEXTS),
            self.mostly(self.randint(1, 4), None, INT_MAX, 0),
            self.date_text(),
            self.date_text(),
            self.mostly(self.randrange(40), None, 777, -1, LONG_MAX),
            self.mostly(
                self.choice([1, self.randrange(100), self.randrange(100)]), None, -2
            ),
            self.mostly(self.randrange(8), None, 55, 56),
            self.mostly(self.randint(1, 3), None, 0, -1, -40, 1_500_000),
            self.choice([2022, 2023, 2024]),
            self.moment(),
        )

    def return_of(self, sale: tuple) -> tuple:
        delay = timedelta(
            days=self.choice([-7, 0, 5, 60]), microseconds=self.choice([-1, 0, 1])
        )
        quantity = self.mostly(1, None, -1, 50)
        product_key = self.mostly(sale[4], None, 3, 778)
        return (
            self.date_text(),
            sale[6],
            product_key,
            quantity,
            sale[0],
            self.choice(EDGE_CASE_TEXTS),
            sale[9] + delay,
        )

    def customer(self, key: int) -> tuple:
        email = self.choice(
            [
                "shop@example.test",
                *(f"{self.randrange(50)}@example.test" for _ in range(2)),
            ]
        )
        return (
            key,
            *self.choices([None, "", "Ann", self.choice(EDGE_CASE_TEXTS)], k=3),
            self.date_text(),
            self.mostly(
                email, email.upper(), f" {email} ", f"\t{email}", "7", "", None
            ),
            self.choice([str(self.randrange(60)), self.choice(EDGE_CASE_TEXTS)]),
            self.choice([None, 0, 50_000]),
            self.choice([None, "", "Guide", "guide"]),
            self.choice(EDGE_CASE_TEXTS),
        )

    def update(self, update_id: int) -> tuple:
        key = self.choice([1, self.randrange(100), self.randrange(100)])
        values = _TableGenerator(f"{key}/{self.randrange(3)}").customer(key)
        return (
            update_id,
            self.moment(),
            self.random() < 0.25,
            *values[:-1],
            self.choice([None, ""]),
        )

    def product(self, key: int) -> tuple:
        prices = [
            None,
            Decimal("0.00"),
            Decimal("0.10"),
            Decimal("0.20"),
            Decimal("19.99"),
            Decimal("-3.00"),
        ]
        cost = self.choice(prices)
        price = self.mostly(self.choice(prices), Decimal("99999999.99"))
        successor = self.choice(
            [
                None,
                None,
                key - 1,
                key - 1,
                key - 1,
                self.mostly(self.randrange(45), key, 999),
            ]
        )
        return (
            key,
            self.mostly(self.randrange(7), None, 66),
            *self.choices(EDGE_CASE_TEXTS, k=4),
            cost,
            price,
            successor,
        )

    def upload_lines(self) -> list[tuple]:
        headers = [
            *(
                HEADER,
                HEADER.upper(),
                BYTE_ORDER_MARK + HEADER,
                ",".join(reversed(ORDER_LINE_COLUMNS)),
            ),
            *(
                HEADER + ",Order_Number",
                HEADER + ',x,"a,b",,x',
                '"order_number","say ""hi""",order_date',
            ),
            *(
                "order_number",
                " order_number,a",
                'order_number,"a',
                "",
                BYTE_ORDER_MARK,
                "a,b",
                "order_number,",
            ),
            "order_number,fields,names,kind,file_url,_metadata,7,\N{KELVIN SIGN}ind,order_quantity",
        ]
        sizes = (0, 2, 30)
        files = [
            [header, *(self.upload_line(header) for _ in range(size))]
            for header in headers
            for size in sizes
        ]
        files += [files[2], files[2], files[0], [files[2][0], *reversed(files[2][1:])]]
        lines = []
        for file_index, file_lines in enumerate(files):
            line_numbers = sorted(self.sample(range(-3000, 3000), len(file_lines)))
            arrived_at = self.moment()
            for line_no, text in zip(line_numbers, file_lines, strict=True):
                lines.append(
                    (
                        f"up/{file_index}.csv",
                        line_no,
                        text,
                        arrived_at + timedelta(self.mostly(0, 400)),
                    )
                )
        self.shuffle(lines)
        return lines

    def upload_line(self, header: str) -> str:
        values = [
            ["SO1", "SS-s", '"S,""O"""', " ", "7"],
            ["1", "-0", "007", '"2"', str(INT_MAX), str(-INT_MAX - 1)],
            ["1/2/2023", "2023-01-02", '"12/31/9999"'],
            ["3", str(INT_MAX + 1), str(-INT_MAX - 2), str(LONG_MAX)],
            ["1.5", "-2", str(LONG_MAX + 1)],
        ]
        edge_cases = ["", "", '""', "+1", " 1", "1.", "1e3", "2/30/2023", "a\rb"]
        line = ",".join(
            self.mostly(self.choice(values[i % 5]), *edge_cases)
            for i in range(header.count(",") + 1)
        )
        malformed = [
            "",
            header,
            header.removeprefix(BYTE_ORDER_MARK),
            line + ",",
            line[2:],
            line + '"',
            f'"a"b,{line}',
        ]
        return self.choice(
            [line, line, line.rpartition(",")[0], self.choice(malformed)]
        )

    def upload_manifest(self, urls: list[str]) -> list[tuple]:
        edge_case_names = [
            None,
            "",
            "../up",
            "_hidden",
            ".x",
            "a b",
            "é",
            "x\n",
            "x" * 200,
            "x" * 201,
            "same.csv",
        ]
        entries = [
            (
                self.mostly(url, None, "", url.upper()),
                self.mostly(
                    self.choice(["Sales", "Sales_2023", "sales_2023", "Old_Sales"]),
                    *edge_case_names,
                ),
                self.mostly(
                    f"{self.randrange(40)}{self.choice(['.csv', '.csv', '.CSV', '.gz', ''])}",
                    *edge_case_names,
                ),
            )
            for url in urls * 2
        ]
        return self.with_copies([*entries, (None, None, None)])
