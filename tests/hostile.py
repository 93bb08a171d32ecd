"""Randomly generated adversarial tables covering the edge cases allowed in the input.

All text is synthetic, and much of it is deliberately malformed. Values come from small ranges, so
ties, exact thresholds, zero totals and orders spanning multiple days and warehouses are common.
"""

import random
from datetime import date, timedelta

from dayzero.sources.schemas import BUCKETS
from tests import tables

PRODUCTS = list(range(1, 25)) + [2**62 + 1]
USERS = list(range(1, 60)) + [-7]
WAREHOUSES = list(range(1, 17))
CITIES = ["Alba", "ALBA", "Río Ñu", "", "country"] + [f"Villa {n}" for n in range(9)]
ALIASES = {
    "alb": "Alba",
    "alba": "Alba",
    "río ñu": "Río Ñu",
    "v1": "Villa 1",
    "co": "country",
}
CITY_CELLS = [
    *(
        None,
        "",
        "\N{NO-BREAK SPACE}",
        "Nacional",
        "alb / NACIONAL",
        "Atlantis",
        ",·/",
        "CO",
    ),
    *(
        "ALB",
        "RÍO ÑU\t· Solo Pro Users",
        "v1 SOLO PRO USERS,alb/Alba,x",
        "\N{EM SPACE}v1, río ñu",
    ),
]
NAMES = ["Cola", "cola", " Cola\t", "Ñam 🌶", "a/b=c", "it's"]
NAMES += ["\N{IDEOGRAPHIC SPACE}Té", "\N{EM SPACE}"]
BUDGETS = [
    "$40",
    "$1,2",
    " $ 30",
    "2 5 MXN",
    "12.75",
    "-$5",
    "+7",
    "",
    "tbd",
    "9" * 20,
    "0",
]
LABELS = ["Agua", "agua", "Água", "Agua ", 'Say "hi"\\']
LABELS += ["\N{FULLWIDTH TILDE}", "🌶", "", "a\nb", "Z"]
AMOUNTS = [10, 10, 10, 20, 30, 19, 21, 12, 9.5, 10.5, 0.5, 0.005, 0, -10, -0.5]
DATE_TEXTS = [
    "2026-02-30",
    "2026-3-1",
    "10/03/2026",
    "2026-03-10T00",
    "",
    " ",
    "0000-01-01",
]
DATE_TEXTS += ["2026-03-1\N{ARABIC-INDIC DIGIT ZERO}"]
# Promo days cover the start of the long history, a campaign-heavy period, today and the future.
EARLY_DAY = (date(2023, 1, 20) - tables.PROMO_DAY).days
TODAY = (date(2026, 6, 30) - tables.PROMO_DAY).days


class AdversarialDataset:
    """Seeded generator of rows for all input tables."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._promo_days = [EARLY_DAY, TODAY, TODAY + 1, TODAY + 5]
        self._promo_days += self._random.sample(range(-200, TODAY), 70)
        self._sheet = self._sheet_rows()

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every table, keyed by table name."""
        order_lines, orders, ledger_entries = self._trade()
        return {
            "campaign_skus": self._sheet,
            "order_lines": self._with_repeats(order_lines),
            "app_orders": self._with_repeats(orders),
            "funding_ledger": ledger_entries,
            "inventory_snapshots": self._with_repeats(self._snapshots()),
            "stock_lots": [self._lot(lot_id) for lot_id in range(150)],
            "warehouse_versions": self._with_repeats(
                [self._version() for _ in range(90)]
            ),
            "city_aliases": [
                {"city_alias": alias, "city": ALIASES[alias]} for alias in ALIASES
            ],
            "catalog_uploads": [self._upload() for _ in range(500)],
            "analysis_requests": [
                self._request(request_id) for request_id in range(60)
            ],
        }

    def _pick(self, values):
        return self._random.choice(values)

    def _maybe(self, values):
        return None if self._random.random() < 0.07 else self._pick(values)

    def _country(self) -> str | None:
        return self._pick(["MX"] * 15 + ["mx", "PE", None])

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.sample(rows, len(rows) // 10)
        self._random.shuffle(rows)
        return rows

    def _time_on(self, day_offset: int):
        seconds = self._pick([0, 0, 0.25, 0.5, 1, 3599, 3600, 43200, 86399.999999])
        return tables.timestamp_at(day_offset, 0) + timedelta(seconds=seconds)

    def _promotion(self) -> tuple[int, int | None]:
        row = self._pick([row for row in self._sheet if row["promo_date"]])
        return (row["promo_date"] - tables.PROMO_DAY).days, row["product_id"]

    def _sheet_rows(self) -> list[dict]:
        campaigns = [
            (self._pick(NAMES), promo_offset)
            for promo_offset in self._promo_days + self._promo_days[:20]
        ]
        rows = [
            campaign for campaign in campaigns for _ in range(self._pick([1, 2, 3, 4]))
        ]
        self._random.shuffle(rows)
        return [
            tables.sku_row(
                self._maybe(PRODUCTS),
                self._maybe([name]),
                promo_date=self._maybe([tables.day(promo_offset)]),
                product_name=self._maybe(LABELS),
                city=self._pick(CITY_CELLS),
                budget_maker=self._maybe(BUDGETS),
                budget_growth=self._maybe(BUDGETS),
                status=self._maybe(
                    ["Ejecutado", " Ejecutado\r", "ejecutado", "Pendiente"]
                ),
            )
            for name, promo_offset in rows
        ]

    def _trade(self) -> tuple[list[dict], list[dict], list[dict]]:
        order_lines, orders, ledger_entries = [], [], []
        boundary_offsets = [
            1,
            2,
            6,
            7,
            8,
            14,
            15,
            16,
            28,
            29,
            30,
            31,
            45,
            60,
            61,
            120,
            121,
            180,
            181,
        ]
        for order_id in range(1, 2500):
            promo_offset, promo_product_id = self._promotion()
            order_offset = promo_offset + self._pick([0, -1, 1]) * self._pick(
                boundary_offsets
            )
            for country in self._pick([["MX"]] * 12 + [[], ["PE"], ["MX", "PE"]]):
                orders.append(
                    tables.order(
                        order_id,
                        self._maybe(
                            [1, self._pick(USERS), self._random.randrange(400)]
                        ),
                        country=country,
                        created_at=self._time_on(order_offset),
                        store_type=self._maybe(
                            ["express", "EXPRESS_X", "Exprés", "market"]
                        ),
                    )
                )
            basket = [promo_product_id] + [
                self._maybe(PRODUCTS) for _ in range(self._pick([0, 0, 1, 2, 9]))
            ]
            for product_id in basket:
                booking_offset = order_offset + self._pick([0] * 12 + [1, -1, 40, -200])
                order_lines.append(self._line(order_id, booking_offset, product_id))
                ledger_entries += [
                    self._entry(order_lines[-1], booking_offset)
                    for _ in range(self._pick([0, 0, 1, 3]))
                ]
        return order_lines, orders, ledger_entries

    def _line(self, order_id: int, booking_offset: int, product_id: int | None) -> dict:
        buckets = self._random.sample(BUCKETS, self._pick([0, 1, 1, 2]))
        return tables.line(
            order_id,
            booking_offset,
            product_id,
            reference_id=self._maybe([1, 2, 3]),
            warehouse_id=self._maybe(WAREHOUSES + [99]),
            country=self._country(),
            count_to_gmv=self._maybe([True] * 9 + [False]),
            gmv=self._maybe(AMOUNTS),
            units=self._maybe([1, 1, 2, 3, 20, 0, -1, -3]),
            synced_at=self._maybe(
                [self._time_on(booking_offset + self._pick([0, 0, 1, 2, 90]))]
            ),
            **{
                column: self._maybe(LABELS)
                for column in ("product_name", "brand", "category")
            },
            **{bucket: self._pick(AMOUNTS) for bucket in buckets},
        )

    def _entry(self, order_line: dict, booking_offset: int) -> dict:
        row = tables.entry(
            self._maybe([order_line["order_id"]]),
            self._maybe(AMOUNTS),
            self._time_on(booking_offset + self._pick([0, 0, 0, 0, 1, -1])),
            reference_id=self._maybe([order_line["reference_id"]] * 5 + [4]),
            list_allies=self._maybe(
                ["Maker", "", "HOUSE FUND", "Maker, House Fund", "housefund"]
            ),
        )
        return row | {"discount_at": self._maybe([row["discount_at"]])}

    def _snapshots(self) -> list[dict]:
        rows = []
        for _ in range(1500):
            promo_offset, product_id = self._promotion()
            warehouse_id = self._pick(WAREHOUSES + [99])
            for day_offset in self._random.choices(
                [-2, -1, -1, -1, 0, 0, 1, 2, 7, 8], k=4
            ):
                units = self._maybe([0, 0, 1, 2, 5, 5, 10, -1, -5])
                row = tables.stock_snapshot_row(
                    promo_offset + day_offset, units, warehouse_id, product_id
                )
                rows.append(row | {"country": self._country()})
        return rows

    def _lot(self, lot_id: int) -> dict:
        return {
            "lot_id": lot_id,
            "product_id": self._maybe(PRODUCTS),
            "warehouse_id": self._maybe(WAREHOUSES),
            "stock": self._maybe([0, 5, 9]),
            "reserved": self._maybe([0, 2, 7]),
            "expiration_at": self._maybe(
                [self._time_on(TODAY + self._pick([-1, 0, 0, 1]))]
            ),
            "deleted": self._maybe([False, False, True]),
        }

    def _version(self) -> dict:
        return tables.warehouse_version_row(
            self._pick(WAREHOUSES),
            self._maybe(CITIES + ["Alba", "Villa 1", None]),
            self._pick([0, 0, 1, None]),
            warehouse_name=self._maybe(["A", "B", "b", "C inactive", "C INACTIVE"]),
            country=self._country(),
            is_cedi=self._maybe([False] * 8 + [True]),
        )

    def _upload(self) -> dict:
        row = self._pick(self._sheet)
        fields = [
            self._pick(
                [
                    "Agua",
                    '"Agua, sin gas"',
                    'Agua "a,b" 1l',
                    '"Say ""hi"""',
                    "",
                    '5" pan',
                ]
            ),
            self._pick(
                [str(row["product_id"])] * 6 + ["+3", "-4x", "3.9", "x3", "", "9" * 19]
            ),
            row["campaign_name"] or "",
            *self._pick(
                [[], ["Alba", f'"{self._pick(BUDGETS)}"', self._pick(BUDGETS + [".5"])]]
            ),
            self._pick([str(row["promo_date"])] * 30 + DATE_TEXTS),
            self._pick(["Ejecutado", "Pendiente\r", ""]),
            *self._pick([[], [], [], ["extra"], ["a", "b"]]),
        ]
        csv_line = ",".join(fields[: self._pick([99] * 12 + [0, 1, 4])])
        return tables.upload(
            self._maybe([csv_line] * 20 + ["\r"]), line_no=self._pick(range(1, 20))
        )

    def _request(self, request_id: int) -> dict:
        promo_offset, product_id = self._promotion()
        promo_date_text = str(tables.day(promo_offset))
        dirty_product_ids = [product_id, product_id, None, self._pick(PRODUCTS)]
        product_id_lists = [
            [product_id],
            dirty_product_ids,
            PRODUCTS,
            [999],
            [None],
            [],
        ]
        date_texts = (
            [promo_date_text, f' "{promo_date_text}";'] * 12
            + ["0001-01-01", "9999-12-31"]
            + DATE_TEXTS
        )
        return {
            "request_id": request_id,
            "product_ids": self._maybe(product_id_lists),
            "date_text": self._maybe(date_texts),
        }
