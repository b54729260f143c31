"""A small dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed dates, numbers and CSV lines are intentional.
Values are sampled from short lists, so that key collisions and ties are common.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from curbstar.schemas import TEXT, TICKET_COLUMNS, TICKETS

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "A",
    "a",
    "A ",
    "AB",
    'say "hi", twice',
    "é",
    "Ａ",
    "\U0001f697",
]
EDGE_CASE_INTEGERS = [None, 0, 1, -1, 2**31 - 1, -(2**31)]

COMMON_VALUES = {
    "plate_id": [
        "AAA1",
        "AAB1",
        "ABB1",
        "aaa1",
        "AAA1 ",
        "AA\U0001f6971",
        "NOTAG",
        "",
        "Z",
    ],
    "plate_type": ["PRV", "TRD"],
    "registration_state": ["QA"],
    "vehicle_make": ["ORVANE"],
    "vehicle_year": [2015],
    # In the test time zone, DST skips 02:30 on 12 March 2023 and repeats 01:30 on 6 November 2022.
    "issue_date": [
        "12/31/2022",
        "01/01/2023",
        "01/29/2023",
        "01/30/2023",
        "03/12/2023",
        "11/06/2022",
        "06/05/2023",
    ],
    "violation_time": [
        "0230A",
        "0130A",
        "0430A",
        "0431",
        "1215A",
        "1215p",
        "0400P",
        "1745P",
        "2359",
        "0000X",
    ],
    "violation_code": [1, 2, 3, 15],
    "violation_precinct": [0, 7],
    "issuer_code": [0, 5, 2**40],
    "issuer_precinct": [0, 7],
    "issuing_agency": ["TRF", "POL", None],
    "issuer_command": ["T1", None],
    "issuer_squad": ["A"],
    "street_name": [
        "Oak St",
        " OAK  st ",
        "Oak Street",
        "Émile Rd",
        "émile rd",
        "Oak\tSt",
        "  ",
        None,
    ],
    "street_code1": [0, 1, 2, 3],
    "street_code2": [0],
    "street_code3": [0, None],
}
RARE = {
    "issue_date": [
        *(
            "02/29/2024",
            "01/01/0001",
            "10/10/1582",
            "12/01/9999",
            "01/01/2022",
            "09/30/2023",
            "10/01/2023",
        ),
        *(
            None,
            "",
            "02/29/2023",
            "02/30/2023",
            "7/4/2022",
            "01/01/2023 ",
            "01/01/2023\n",
            "13/01/2023",
        ),
        *("00/10/2023", "01/01/0000", "٠١/٠١/٢٠٢٣", "2023-01-01"),
    ],
    "violation_time": [None, "", "1260P", "2400A", "43A", " 930A", "+930A", "٠٩٣٠A"],
    "violation_code": [None, 99, 2**62],
    "street_code2": [3, 4, 5, -6],
    "street_code3": [5, 70, 2**31 - 1],
}

FINES = {1: "50.00", 2: "0.00", 3: "99999999.99", 4: "10.50", 2**62: "0.01"}
FINE_FILES = {
    "a.csv": "CODE ,FINE_AMOUNT\n1,10\n2,20.5\n",
    "b.csv": "",
    "c.csv": "7,70.00",
    "d.csv": "CODE ,FINE_AMOUNT\r1,60.00\r\n\r\n 001 , 61.5 \n15,15\r2,0\r3,\r3,1.234\rx,1\r4,1,2\r5,-1\r1,123456789",
}


def _generate_ticket(rng: random.Random) -> dict:
    row = {}
    for field in TICKETS:
        fallback_values = (
            EDGE_CASE_STRINGS if field.dataType == TEXT else EDGE_CASE_INTEGERS
        )
        use_rare = rng.random() < (0.2 if field.name == "issue_date" else 0.06)
        row[field.name] = rng.choice(
            (RARE if use_rare else COMMON_VALUES).get(field.name, fallback_values)
        )
    return {**row, "summons_number": rng.choice([*range(-2, 150), 2**63 - 1])}


def _generate_delivery(
    rng: random.Random, size: int, existing_rows: list[dict]
) -> list[dict]:
    """Generate a batch of new tickets, plus exact duplicates and modified versions of new and existing tickets."""
    rows = [_generate_ticket(rng) for _ in range(size)]
    all_rows = rows + existing_rows
    duplicates = rng.choices(all_rows, k=size // 5)
    modified_rows = [
        {**rng.choice(all_rows), column: _generate_ticket(rng)[column]}
        for column in TICKET_COLUMNS
    ]
    swapped_value_rows = [
        {**row, "hydrant_violation": left, "double_parking_violation": right}
        for row in rng.choices(rows, k=3)
        for left, right in [("Y", None), (None, "Y"), ("", "Y"), ("Y", "")]
    ]
    return rows + duplicates + modified_rows + swapped_value_rows


def _csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", "")


def _generate_ticket_files(
    rng: random.Random, existing_rows: list[dict]
) -> dict[str, list[str | None]]:
    def generate_lines(
        columns: list[str], quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        return [
            _csv_line([row.get(name) for name in columns], quoting)
            for row in _generate_delivery(rng, 10, existing_rows)
        ]

    columns = list(TICKET_COLUMNS)
    header = _csv_line([name.replace("_", " ").title() + "?  " for name in columns])
    reordered_columns = ["remark", *reversed(columns[:30])]
    numbers = [
        "+7",
        "007",
        "-0",
        " 7",
        "7 ",
        "2.5",
        "1e3",
        "N/A",
        "٧",
        "2147483648",
        "9223372036854775808",
        '""',
    ]
    return {
        "full.csv": [
            "﻿" + header,
            *generate_lines(columns),
            "",
            header,
            "1,2",
            generate_lines(columns)[0] + ",",
        ],
        "quoted.csv": [
            _csv_line(reordered_columns, csv.QUOTE_ALL),
            *generate_lines(reordered_columns, csv.QUOTE_ALL),
        ],
        "numbers.csv": [
            "Vehicle Year,SUMMONS \t NUMBER",
            *(f"{a},{b}" for a in numbers for b in numbers[::3]),
        ],
        "types.csv": [
            "a,b,c,d,e,,É",
            "1,1,1,1.,,,",
            "-2147483648,2147483648,9223372036854775808,2.5,,-2.5,x",
        ],
        "twins.csv": [
            "Summons Number,Plate Id,plate  id",
            "1,first,second",
            '2,,"cut, short',
            '3,"a""",""""',
        ],
        "no_summons.csv": ["Plate Id", "AAA1"],
        "only_header.csv": ["Summons Number"],
        "blank_header.csv": ["", "1", "1,2"],
        "headless.csv": [None, "1,AAA1"],
    }


def _generate_payments(rng: random.Random) -> list[dict]:
    issue_times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2022, 12, 31, 23, 59),
        datetime(2023, 1, 30, 4, 0),
    ]
    delays = [
        timedelta(days=days, microseconds=micros)
        for days in (-40, 0, 30, 200)
        for micros in (-1, 0, 1)
    ]
    payment_times = [
        *(issue_time + delay for issue_time in issue_times for delay in delays),
        datetime(2023, 10, 1),
    ]
    payments = [
        {
            "payment_id": payment_id,
            "summons_number": rng.choice([None, *range(-2, 170)]),
            "paid_at": rng.choice(payment_times),
            "amount": Decimal(
                rng.choice(["50.00", "25.00", "0.00", "-50.00", "99999999.99"])
            ),
        }
        for payment_id in range(400)
    ]
    return payments + rng.choices(payments, k=40)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the six input tables. Batch numbers have gaps, and batch 3 has no valid event times."""
    rng = random.Random(seed)
    tickets = _generate_delivery(rng, 400, [])
    batches = {
        7: _generate_delivery(rng, 80, tickets),
        3: [{**_generate_ticket(rng), "violation_time": None}],
        1: _generate_delivery(rng, 80, tickets),
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in _generate_ticket_files(rng, tickets).items()
        for line_no, line in enumerate(content, 1)
        if line is not None
    ]
    rng.shuffle(lines)
    return {
        "tickets": tickets,
        "ticket_batches": [
            {**row, "batch_no": batch_no}
            for batch_no, rows in batches.items()
            for row in rows
        ],
        "violation_fines": [
            {"code": code, "fine_amount": Decimal(amount)}
            for code, amount in FINES.items()
        ],
        "ticket_lines": [
            {"line_id": line_id, **line} for line_id, line in enumerate(lines)
        ],
        "fine_files": [
            {"file_name": name, "content": content}
            for name, content in FINE_FILES.items()
        ],
        "fine_payments": _generate_payments(rng),
    }
