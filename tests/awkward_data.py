"""Random tables of edge-case values. All records are synthetic, and the malformed text is intentional."""

import csv
import io
import random
from datetime import datetime, timezone

from crashworks.schemas import MAIN_TABLES, SCHEMAS, get_extract_schema
from tests.support import timestamp_at

_MISSING_VALUES = [
    None,
    "NA",
    "na",
    "Unknown",
    "NOT REPORTED",
    "INVALID VALUE",
    "",
    " ",
    "NA ",
]
_FACTORS = [
    "NONE",
    "none",
    "IMPAIRED - ALCOHOL",
    "alcohol, speed",
    "OVER SPEED LIMIT",
    "TAILGATING",
    "ÉBLOUI",
]
_DAMAGE = [
    *[
        "NO DAMAGE",
        "DAMAGED 1 SLIGHT",
        "DAMAGED 3",
        "DAMAGED 4",
        "DAMAGED 4 ",
        "DAMAGED 5",
        "DAMAGED 7 WRECKED",
    ]
    * 2,
    *[
        "DAMAGED 10",
        "damaged 6",
        "DAMAGED ",
        "DAMAGED ٥",
        "DAMAGED " + "9" * 45,
        "UNKNOWN",
    ],
]
_TIMES = [
    timestamp_at(days=days, hours=hours, microseconds=micros)
    for days in (-400, -31, 0, 30, 64, 71, 90, 182, 304)
    for hours in (0, 1)
    for micros in (-1, 0, 1)
]
_LABELS = {
    "unit_desc_id": [
        "MOTOR VEHICLE",
        "NON-MOTOR VEHICLE",
        "motor vehicle",
        "PEDESTRIAN",
    ],
    "veh_make_id": [
        *["ARDEN"] * 12,
        *["ØRVIK"] * 10,
        "arden ",
        "BELL, RAY & CO",
        "CORVA",
        "DUNE",
        "Ｚ",
        "😀",
    ],
    "veh_body_styl_id": [
        "SEDAN, 4-DOOR",
        "SEDAN, 4-DOOR",
        "MOTORCYCLE",
        "POLICE MOTORCYCLE",
        "VAN",
        "van",
    ],
    "veh_color_id": [f"C{number}" for number in range(12)],
    "veh_lic_state_id": [f"S{number}" for number in range(28)],
    "veh_hnr_fl": ["Y", "Y", "N", "N", "y"],
    "contrib_factr_1_id": _FACTORS,
    "contrib_factr_2_id": _FACTORS,
    "veh_dmag_scl_1_id": _DAMAGE,
    "veh_dmag_scl_2_id": _DAMAGE,
    "fin_resp_type_id": [
        "PROOF OF LIABILITY INSURANCE",
        "LIABILITY INSURANCE POLICY",
        "CASH BOND",
    ],
    "vin": [*["V0"] * 10, "v0", *[f"V{number}" for number in range(1, 8)]],
    "prsn_gndr_id": ["MALE", "MALE", "MALE", "FEMALE", "male", "FEMALE "],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "group a"],
    "prsn_airbag_id": [
        "NOT DEPLOYED",
        "NOT DEPLOYED",
        "DEPLOYED",
        "DEPLOYED, CURTAIN",
        "deployed",
    ],
    "drvr_lic_type_id": [
        "DRIVER LICENSE",
        "DRIVER LICENSE",
        "COMMERCIAL DRIVER LIC.",
        "ID CARD",
    ],
    "drvr_lic_cls_id": ["CLASS C", "CLASS A", "UNLICENSED", "UNKNOWN"],
    "drvr_lic_state_id": [
        "Northmark",
        "northmark",
        "Northmark ",
        "São Vela",
        "a/b=c%20",
        "..",
        "007",
        "x" * 300,
    ],
    "drvr_zip": [
        "00417",
        "00417",
        "417",
        "31993",
        "31993-0042",
        "31993 ",
        "319930",
        "٣١٩٩٣",
        "50320",
        "None",
    ],
    "charge": [
        "SPEEDING",
        "SPEEDING",
        "speeding",
        "NO LICENSE / SPEEDING",
        "dwi",
        'RAN "STOP"',
        "x" * 3000 + "SPEED",
    ],
    "damaged_property": [
        "NONE",
        "NONE",
        "none",
        "FENCE, fence;; 12  ft of  FENCE ",
        "1 FT OF 2 FT OF WALL",
        "café",
    ],
    "drvr_lic_restric_id": ["NONE", "DAYLIGHT ONLY", "daylight only", "A|B"],
    "drvr_lic_endors_id": ["NONE", "TWO-WHEELER", "ÉCOLE"],
}
_VALUES_BY_COLUMN = {
    **{column: labels * 4 + _MISSING_VALUES for column, labels in _LABELS.items()},
    "crash_id": [*[None] * 8, *[2**40] * 30, -5, 0, 2**63 - 1, *range(1, 200)],
    "unit_nbr": [None, -1, *[1] * 6, *[2] * 5, 3],
    "death_cnt": [None, None, -1, 0, 0, 0, 0, 1, 1, 2, 3, 2**31 - 1],
    "tot_injry_cnt": [None, -1, 0, 0, 0, 1, 1],
    "prsn_age": [None, -1, 0, 17, 30, 41, 64, 65, 120, 121, 999],
    "crash_ts": [
        *[None] * 6,
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
        *_TIMES,
    ],
    "received_ts": _TIMES,
}
_VALUES_BY_COLUMN["veh_make_id"] = _VALUES_BY_COLUMN["veh_make_id"] * 3 + [
    "ARDN",
    "ARDENN",
    "ORVIK",
    "RVIK",
    "ADREN",
    "A😀DEN",
]
_EDGE_CASE_NUMBERS = [
    "NA",
    "?",
    " 1",
    "+1",
    "1.0",
    "-",
    "007",
    "-0",
    "2147483648",
    "-2147483648",
    "9" * 20,
    "٣",
]
_ROW_COUNTS = {
    "units": 600,
    "primary_person": 600,
    "charges": 400,
    "damages": 200,
    "restrictions": 200,
    "endorsements": 200,
}


def generate_edge_case_tables(seed):
    """Generate records for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    tables = {}
    for table, row_count in _ROW_COUNTS.items():
        records = [
            _generate_record(rng, SCHEMAS[table].names) for _ in range(row_count)
        ]
        duplicates = rng.sample(records, row_count // 20)
        redeliveries = [
            {**row, "received_ts": rng.choice(_TIMES)}
            for row in rng.sample(records, row_count // 20)
        ]
        corrections = [
            {**row, **_generate_record(rng, [rng.choice(list(row))])}
            for row in rng.sample(records, 40)
        ]
        tables[table] = records + duplicates + redeliveries + corrections
    file_names = [
        f"batch {batch}/{table}.csv" for batch in range(8) for table in MAIN_TABLES
    ]
    file_names += ["units.csv", "a/old_units.csv"]
    tables["extract_lines"] = [
        line for file_name in file_names for line in _generate_csv_file(rng, file_name)
    ]
    rng.shuffle(tables["extract_lines"])
    return tables


def _generate_record(rng, columns):
    return {column: rng.choice(_VALUES_BY_COLUMN[column]) for column in columns}


def _generate_csv_file(rng, file_name):
    columns = get_extract_schema(
        next(table for table in MAIN_TABLES if file_name.endswith(f"{table}.csv"))
    ).names
    columns = rng.choice(
        [
            columns,
            columns,
            columns,
            [*columns, "prsn_age"],
            columns[1:],
            [*columns, columns[0]],
        ]
    )
    columns = rng.sample(columns, len(columns))
    header = rng.choice([str.upper, str.lower])(",".join(columns))
    lines = [
        header,
        *[
            _generate_csv_line(rng, columns, header)
            for _ in range(rng.choice([0, 2, 4, 40, 40]))
        ],
    ]
    first_line_number = rng.choice([1, 1, 5])
    return [
        {"file_name": file_name, "line_nbr": number, "line_text": text}
        for number, text in enumerate(lines, first_line_number)
    ]


def _generate_csv_line(rng, columns, header):
    values = [
        rng.choice(
            _EDGE_CASE_NUMBERS if rng.random() < 0.1 else _VALUES_BY_COLUMN[column]
        )
        for column in columns
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(values)
    line = buffer.getvalue()
    offset = rng.randrange(len(line) + 1)
    return rng.choice(
        [
            *[line] * 12,
            "",
            header,
            line[:offset],
            f"{line},",
            f'{line[:offset]}"{line[offset:]}',
            f" {line}",
        ]
    )
