"""Generate a small edge-case dataset that still satisfies the table constraints.

All data is synthetic, including the deliberately corrupted text. It covers padded and overlong
keys, invalid numbers, malformed CSV lines, orphaned foreign keys, cycles, ties, and coordinates at
the poles and on the antimeridian. For each key type, one hot key holds about a third of the rows.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from propmart.schema import (
    LOT_AREA_COLUMNS,
    LOT_NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
)

RELEASES = [
    date(2021, 10, 27),
    date(2022, 4, 28),
    date(2022, 10, 27),
    date(2023, 4, 28),
]
NULL_LIKE_VALUES = [None, "", " ", "NULL", "nan", " None ", "NaN"]
EDGE_CASE_NUMBERS = [
    "-",
    "n.c.",
    "inf",
    "1e14",
    "1e400",
    "3000000000",
    "1,234.5",
    "1,5",
    "-3.9",
    "0e99",
]
BAD_DATES = ["2023-02-30", "2023-02", "0000-01-01", "2023-1-5", "2023-01-05T10:00"]
STREETS = [
    "RUE DU PORT",
    "Rue du Port",
    "RUE DU PROT",
    "RUE DU PORTE",
    "QUE DU PORT",
    "ALLÉE DES ÎLES",
    "ALLEE DES ILES",
    'PLACE "HAUTE", NORD',
    "CLOS 🏠",
    "CLOS 🏡X",
    "A",
    "BC",
    "VOIE " * 40,
]
COMMUNES = ["C01", "C02", "C03", "c03", "C04", "C05", "C06", "Ç07", "C08"]
LOTS = ["1", "2", "10", "07", "7", "12A", "3", "4", "Z" * 25, "Z" * 24]
EDGE_CASE_IDS = {
    "S1": "",
    "S3": "S4 ",
    "S5": "s4",
    "S6": "🏠",
    "S7": "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "P3": "P0 ",
    "P4": "a'b\\",
    -20: -(2**63),
    -13: 2**63 - 1,
}
BUILT_AREAS = [-5, 0, 25, 2**31 - 1, *[50, 50, 75, 120] * 6]
COORDINATES = [
    (2.35, 48.85),
    (179.9995, 10.0),
    (-179.9995, 10.0),
    (30.0, 89.9995),
    (-0.001, -0.001),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all twelve tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "mutation_rows": _generate_flat_rows(rng, 900),
        "csv_lines": _generate_csv_lines(rng),
        **_generate_stored_tables(rng),
    }
    for row in (
        row for name, rows in tables.items() if name.startswith("rel_") for row in rows
    ):
        for column in {
            "id_mutation",
            "id_parcelle",
            "ancien_id_parcelle",
            "id_bien",
        } & set(row):
            row[column] = EDGE_CASE_IDS.get(row[column], row[column])
    return tables


def _generate_flat_rows(rng: random.Random, num_rows: int) -> list[dict]:
    """Generate shuffled flat rows with gaps in ``row_order`` and randomly assigned releases."""
    rows = []
    for row_order in rng.sample(range(-50, 40 * num_rows), num_rows):
        is_duplicate = rows and rng.random() < 0.1
        values = (
            rng.choice(rows) if is_duplicate else _generate_source_values(rng, num_rows)
        )
        rows.append(
            values | {"row_order": row_order, "date_publication": rng.choice(RELEASES)}
        )
    return rows


def _sample_skewed_index(rng: random.Random, size: int) -> int:
    return 0 if rng.random() < 0.33 else rng.randrange(max(size, 1))


def _maybe_corrupt(
    rng: random.Random, text: str, bad_values: list[str] | None = None
) -> str | None:
    draw = rng.random()
    if draw < 0.04:
        return rng.choice(NULL_LIKE_VALUES)
    if draw < 0.10:
        return (
            rng.choice([" ", "\t", "\xa0", "\N{EM SPACE}\x1c"])
            + text
            + rng.choice(["", "  "])
        )
    return rng.choice(bad_values) if bad_values and draw < 0.13 else text


def _generate_source_values(rng: random.Random, num_rows: int) -> dict:
    sale_index = _sample_skewed_index(rng, num_rows // 3)
    # Adjacent sales usually share a seed, so some deeds are duplicated under two sale IDs.
    deed_rng = (
        random.Random(sale_index // 2) if sale_index and rng.random() < 0.85 else rng
    )
    commune_index = _sample_skewed_index(rng, len(COMMUNES))
    text_fields = {
        "id_mutation": (
            f"S{sale_index}" if sale_index % 41 != 40 else "L" * 50 + str(sale_index)
        ),
        "nature_mutation": deed_rng.choice(["Vente", "Vente", "vente", "Echange"]),
        "adresse_numero": rng.choice(["1", "2", "3", "17 ET SUIVANTS"]),
        "adresse_suffixe": rng.choice(["", "", "B"]),
        "adresse_nom_voie": rng.choice(STREETS),
        "adresse_code_voie": f"{rng.randrange(14):04}",
        "code_postal": rng.choice(["01000", "01001"]),
        "code_commune": COMMUNES[commune_index],
        "nom_commune": rng.choice(["Ville", "VILLE", "Œuvre"]) + str(commune_index),
        "code_departement": ["01", "2A", "2a", "97123", "971"][commune_index % 5],
        "ancien_code_commune": rng.choice(COMMUNES[1:]) if rng.random() < 0.03 else "",
        "ancien_nom_commune": "Bourg",
        "id_parcelle": f"P{_sample_skewed_index(deed_rng, num_rows // 4)}",
        "ancien_id_parcelle": f"P{rng.randrange(300)}" if rng.random() < 0.05 else "",
        "code_type_local": rng.choice(["1", "2", "3", "2.0", ""]),
        "type_local": rng.choice(["Maison", "Appartement"]),
        "code_nature_culture": rng.choice(["S", "J", "s", "X", ""]),
        "nature_culture": rng.choice(["sol", "jardin"]),
        "code_nature_culture_speciale": rng.choice(["", "PARC"]),
        "nature_culture_speciale": rng.choice(["", "parc"]),
        **{
            name: deed_rng.choice(LOTS) if deed_rng.random() < 0.2 else ""
            for name in LOT_NUMBER_COLUMNS
        },
    }
    numeric_fields = {
        "numero_disposition": rng.choice(["000001", "1.0", "2"]),
        "valeur_fonciere": deed_rng.choice(
            ["200 000,505", "1.2e+05", "120000", "0", "-5", "9e11"]
        ),
        "numero_volume": rng.choice(["", "", "3"]),
        "surface_reelle_bati": rng.choice(["50", "50.0", "90.9", ""]),
        "nombre_pieces_principales": rng.choice(["1", "2"]),
        "surface_terrain": rng.choice(["400", "1\xa0200,5", "+.5"]),
        "longitude": rng.choice(["2.35", "-0,00000000005", "200"]),
        "latitude": rng.choice(["48.85", "95"]),
        **{name: rng.choice(["", "", "48,5", "9"]) for name in LOT_AREA_COLUMNS},
    }
    sale_date = date(2020, 1, 1) + timedelta(
        deed_rng.randrange(30) * 45 + deed_rng.randrange(2)
    )
    return {
        "date_mutation": _maybe_corrupt(rng, sale_date.isoformat(), BAD_DATES),
        **{name: _maybe_corrupt(rng, text) for name, text in text_fields.items()},
        **{
            name: _maybe_corrupt(rng, text, EDGE_CASE_NUMBERS)
            for name, text in numeric_fields.items()
        },
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_line(fields: list[str | None]) -> str:
        texts = [field or "" for field in fields]
        needs_quotes = [
            ("," in text or '"' in text or rng.random() < 0.02) for text in texts
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quoted else text
            for text, quoted in zip(texts, needs_quotes)
        )

    columns = list(SOURCE_COLUMNS)
    headers = {
        "a.csv": columns,
        "B été 100%+.csv": columns[::-1],
        "_no lots/1.csv": list(REQUIRED_COLUMNS),
        "007": ["extra", *columns, "id_mutation"],
        "lacks_price.csv": [name for name in columns if name != "valeur_fonciere"],
        "lacks_lot_area.csv": [*REQUIRED_COLUMNS, "lot2_numero"],
    }
    lines_by_file = {
        "header_only.csv": [format_line(columns)],
        "empty_header.csv": ["", "a,b", ""],
    }
    lines_by_file["broken_header.csv"] = ['"' + ",".join(columns), "a,b"]
    for name, header in headers.items():
        lines = lines_by_file[name] = [
            "\N{ZERO WIDTH NO-BREAK SPACE}" * (name == "a.csv") + format_line(header)
        ]
        for _ in range(60):
            values = _generate_source_values(rng, 240)
            text = format_line([values.get(column, "x\\") for column in header])
            malformed_lines = [
                "",
                text[:40],
                text + ",x",
                '"' + text,
                '"a"b' + text,
                'a"b' + text,
                ",",
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else text)
    rows = [
        {"file_name": name, "line_no": 5 + 3 * index, "line_text": text}
        for name, lines in lines_by_file.items()
        for index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_parcel(index: int) -> dict:
        longitude, latitude = COORDINATES[_sample_skewed_index(rng, len(COORDINATES))]
        jitter = 180 if latitude > 89 else 0.004
        former_ids = [None, f"P{rng.randrange(130)}", *[f"P{index + 1}"] * 8]
        return {
            "id_parcelle": f"P{index}",
            "ancien_id_parcelle": rng.choice(former_ids + [f"P{index}"] * (index % 2)),
            "surface_terrain": maybe_null(Decimal(rng.randrange(900))),
            "longitude": maybe_null(
                Decimal(f"{longitude + rng.uniform(-jitter, jitter):.4f}")
            ),
            "latitude": maybe_null(
                Decimal(f"{latitude + rng.uniform(-0.004, 0.001):.4f}")
            ),
            "code_commune": COMMUNES[
                _sample_skewed_index(rng, len(COMMUNES)) if index else 0
            ],
        }

    def make_sale(index: int) -> dict:
        edge_case_prices = ["0", "1", "-100.01", "9999999999999.99", "150000", "150000"]
        price = f"{rng.lognormvariate(12, 0.4):.2f}"
        return {
            "id_mutation": f"S{index}",
            "date_mutation": maybe_null(
                date(2017, 1, 1) + timedelta(rng.randrange(292) * 5)
            ),
            "numero_disposition": maybe_null(1),
            "nature_mutation": maybe_null(rng.choice(["Vente", "Vente ", "Échange"])),
            "valeur_fonciere": maybe_null(
                Decimal(rng.choice(edge_case_prices + [price] * 30))
            ),
            "id_parcelle": f"P{_sample_skewed_index(rng, 130)}",
            "adresse_numero": maybe_null(rng.choice(["1", "2"])),
            "adresse_suffixe": rng.choice([None, None, None, ""]),
            "adresse_code_voie": maybe_null(
                rng.choice(["0001", "0002", "0098", "0099"])
            ),
        }

    def make_premises(index: int) -> dict:
        return {
            "id_bien": index * 7 - 20,
            "code_type_local": maybe_null(rng.choice("111222349")),
            "surface_reelle_bati": maybe_null(rng.choice(BUILT_AREAS)),
            "nombre_pieces_principales": maybe_null(rng.randrange(5)),
            "id_mutation": f"S{index if index < 620 else rng.choice([0, 0, 0, index - 620])}",
        }

    land_uses = {
        (f"P{rng.randrange(130)}", rng.choice(["S", "J", "É", "?"])) for _ in range(170)
    }
    lot_links = {
        (_sample_skewed_index(rng, 1050) * 7 - 20, str(rng.randrange(40)))
        for _ in range(600)
    }
    return {
        "rel_mutation": [make_sale(index) for index in range(600)],
        "rel_bien": [make_premises(index) for index in range(1000) if index % 13 != 12],
        "rel_lot_bien": [
            {"id_bien": premises_id, "lot_numero": lot}
            for premises_id, lot in sorted(lot_links)
        ],
        "rel_parcelle": [make_parcel(index) for index in range(120)],
        "rel_parcelle_culture": [
            {
                "id_parcelle": parcel_id,
                "code_nature_culture": land_use_code,
                "surface_nature_culture": maybe_null(
                    Decimal(rng.choice([0, 100, 100, 250]))
                ),
            }
            for parcel_id, land_use_code in sorted(land_uses)
        ],
        "rel_commune": [
            {
                "code_commune": code,
                "nom_commune": maybe_null(rng.choice(["Ville", "🏠" * 100])),
                "code_postal": "01000",
                "code_departement": ["01", "2A", "971"][index % 3],
            }
            for index, code in enumerate(COMMUNES[:-1])
        ],
        "rel_voie": [
            {
                "adresse_code_voie": f"{index:04}",
                "adresse_nom_voie": name,
                "code_commune": "C02",
            }
            for index, name in enumerate(STREETS[:9] + [None])
        ],
        "rel_lot": [
            {
                "lot_numero": str(lot),
                "numero_volume": maybe_null(lot),
                "surface_carrez": Decimal(lot),
            }
            for lot in range(30)
        ],
        "rel_nature_culture": [
            {"code_nature_culture": code, "nature_culture": maybe_null("sol")}
            for code in "SJÉT"
        ],
        "rel_type_local": [
            {"code_type_local": code, "type_local": f"T{code}"} for code in "1234"
        ],
    }
