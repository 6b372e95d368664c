"""A small edge-case dataset. All personal data, keys and corrupt values are synthetic."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cloakroom.schema import TABLE_SCHEMAS
from tests.helpers import sha256
from tests.plain_fernet import make_test_key, encrypt_token

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_ID = 1001
IDS = [None, 0, -7, 2**62, -(2**63), 2**63 - 1, 4_000_000_001, *range(1, 60)]
NAMES = [
    None,
    "",
    "  ",
    "Al",
    "A",
    "Ada Stone",
    " ADA STONE ",
    "Ada Stane",
    "Ada Sto",
    "Çağrı Öz",
    "ÇAĞRI ÖZ",
    "İlk Şen",
]
NAMES += [
    "Stone, Ada",
    'Bo "B" Reed',
    "José Luna",
    "Иван Петров",
    "a.b*c (d) \\E $1",
    "🙂🙂 Smile",
    "x" * 300,
]
EMAILS = [
    None,
    None,
    "",
    " ",
    "n/a",
    "@",
    "a@",
    "a@@b.test",
    "ada.stone@mail.test",
    " Ada.Stone@Mail.test ",
    "İ@mail.test",
]
EMAILS += [
    "cagri.oz@post.test",
    "tab@mail.test\t",
    "line@mail.test\n",
    "gAAAAA@mail.test",
    "y" * 400 + "@long.test",
]
NATIONAL_IDS = [
    None,
    "",
    "11111111111",
    "11111111111",
    "01234567890",
    "1234567890",
    "12345678901\n",
    "١٢٣٤٥٦٧٨٩٠١",
]
PHONES = [
    None,
    "",
    "1234",
    "099912345678",
    "+99912345678",
    "(0999) 1234-5678",
    " 0999 1234 5678 ",
]
BIRTH_DATES = [
    None,
    datetime.date(1900, 1, 1),
    datetime.date(1980, 2, 29),
    datetime.date(1980, 2, 29),
]
BIRTH_DATES += [
    datetime.date(1989, 12, 31),
    datetime.date(1899, 5, 5),
    datetime.date(2031, 1, 1),
]
BALANCES = [
    None,
    *map(
        Decimal,
        (
            "0.00",
            "-0.01",
            "500.00",
            "500.01",
            "9999999999.99",
            "-9999999999.99",
            "12.30",
        ),
    ),
]
SEGMENTS = [None, "", "student", "standard", "standard", "Standard", "senior"]

STANDARD_HEADER = "ID,NAME_,EMAIL,TCNUMBER,TELNR,CITY,SEGMENT,BALANCE"
STANDARD_LINES = [
    "1,Ada Stone,ada.stone@mail.test,01234567890,+99912345678,Dalusk,student,12.30",
    '2,"Stone, Ada", Ada.Stone@Mail.test ,,"",Dölesk,"",-0.5',
    '2,"Bo ""B"" Reed",user2@mail.test,1,2,"a;b",x,1.234',
    "",
    "007,Short",
    "3,Long,user3@mail.test,1,2,3,4,5,surplus,more",
    "   ",
    "\t",
    'x9,No Number,"open quote, to the end',
    '4,mid"quote,"closed"after,"",""""," ",, 1',
    "1234567890123456789,Too Long,carriage\rreturn@mail.test,,,,,12345678901",
    ",,,,,,,",
    STANDARD_HEADER,
]
LANDING_FILES = {
    "20250101_usual.csv": [STANDARD_HEADER, *STANDARD_LINES],
    "20250102 sent+again 100% [1].csv": [STANDARD_HEADER, *STANDARD_LINES],
    "20250103_reordered_lines.csv": [STANDARD_HEADER, *reversed(STANDARD_LINES)],
    "20250104_header_only.csv": [STANDARD_HEADER],
    "20250105_blank.csv": ["", "  "],
    "20250106_late_header.csv": [
        "",
        " \r",
        "email;Id;EMAIL;a.b;;file_name;_key",
        'user5@mail.test;5;second;"x;y";e;f;k',
    ],
    "20250201_windows.csv": [
        "\ufeffID,EMAIL,FAX\r",
        "1,user1@mail.test,(0999) 1234-5678\r",
        "\r",
        "999,keep@x.test,\r",
    ],
    "20250202_marked_copy.csv": ["\ufeff" + STANDARD_HEADER, *STANDARD_LINES],
    "20250203_third_copy_ş.csv": [STANDARD_HEADER, *STANDARD_LINES],
    "20250204_no_id.csv": [
        "HOLDER,CONTACT,REF_NO",
        "Ada,a@b.c,12345678901",
        "Bo,a@.c, 12345678901 ",
        "Cy, a@b..c ,1",
    ],
    "20250205_types.csv": [
        "int,bigint,decimal,double,date,bad_date,mixed,zeros,huge,spaced",
        f"-2147483648,2147483648,9223372036854775808,1.5,2024-02-29,2023-02-29,1,{'0' * 45}7,{'9' * 39}, 1",
        f"+2147483647,-9223372036854775808,{'9' * 38},-00.5,1999-12-31,2024-01-01,2024-01-01,0,1,2",
    ],
    "20250206_hot.csv": [
        "id,name_,email",
        *(f"{HOT_ID},Walk-in,walkin{n % 3}@mail.test" for n in range(30)),
    ],
}


def _make_person(rng: random.Random) -> dict:
    subject_id = HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)
    subject_email = f"user{subject_id}@mail.test"
    return {
        "id": subject_id,
        "name_": rng.choice(NAMES),
        "email": subject_email if rng.random() < 0.7 else rng.choice(EMAILS),
        "tcnumber": rng.choice(
            NATIONAL_IDS
            if subject_id == HOT_ID or rng.random() < 0.1
            else NATIONAL_IDS[:4]
        ),
        "telnr": rng.choice(PHONES),
    }


def _make_timestamp(rng: random.Random, year: int) -> datetime.datetime:
    """Sample from a small set of timestamps to produce ties and one-microsecond differences."""
    offset = datetime.timedelta(
        days=rng.choice([0, 1, 30, 31, 60]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return datetime.datetime(year, 1, 1) + offset


def _make_customer(rng: random.Random, record_id: int, year: int) -> dict:
    return {
        "record_id": record_id,
        **_make_person(rng),
        "gender": rng.choice([None, "F", "F", "F", "f"]),
        "birth_date": rng.choice(BIRTH_DATES),
        "city": rng.choice([None, "Dalusk"]),
        "postcode": rng.choice([None, None, "", "0", "01000", "01000", "01200"]),
        "segment": rng.choice(SEGMENTS),
        "balance": rng.choice(BALANCES),
        "updated_at": _make_timestamp(rng, year) if rng.random() < 0.7 else None,
    }


def _make_record(rng: random.Random, record_id: int) -> dict:
    row = _make_customer(rng, record_id, rng.choice([2021, 2021, 2023]))
    pii_values = [row[name] or "" for name in ("email", "name_", "telnr", "tcnumber")]
    other_email = f"user{rng.choice(IDS)}@mail.test"
    notes = [
        None,
        "",
        " ",
        f"<{other_email.upper()}>,{other_email}\n{other_email}.",
        'a;"b"\r\nc\\"\rd\\',
        "".join(pii_values).upper() * 2,
    ]
    return row | {
        "note": rng.choice(
            [*notes, " and ".join(pii_values), "filler " * 600 + " ".join(pii_values)]
        )
    }


def _make_protected_record(rng: random.Random, record_id: int) -> dict:
    row = _make_customer(rng, record_id, 2022)
    email = row["email"]
    key = make_test_key(998 if row["id"] is None else row["id"])
    row["customer_pseudo_id"] = rng.choice(
        [sha256(email)] * 6 + [None, sha256("stale")]
    )
    if email is not None:
        token = nested = encrypt_token(
            email, key, rng.randrange(2**31), rng.randbytes(16)
        )
        for _ in range(rng.choice([1, 1, 2, 7])):
            nested = encrypt_token(nested, key)
        tampered = token[:40] + ("A" if token[40] != "A" else "B") + token[41:]
        corrupted = [
            email,
            nested,
            nested,
            tampered,
            token[:-8],
            token + "\n",
            encrypt_token(email, make_test_key(999)),
        ]
        row["email"] = rng.choice(
            [token] * 9
            + corrupted
            + [encrypt_token(b"\xff\xfe", key), encrypt_token(tampered, key)]
        )
    return row


def _make_update(rng: random.Random, update_id: int) -> dict:
    changed_at = _make_timestamp(rng, 2025)
    delay = datetime.timedelta(
        hours=rng.choice([0, 24, 500]), microseconds=rng.choice([0, 1])
    )
    change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    return {
        "update_id": update_id,
        "change_type": change_type,
        **_make_person(rng),
        **timestamps,
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    subject_id = rng.choice([None, None, HOT_ID, 777, *IDS[:25]])
    email = rng.choice(
        [
            f"user{subject_id}@mail.test",
            f" USER{rng.choice(IDS)}@mail.test",
            rng.choice(EMAILS),
        ]
    )
    request_type = rng.choice(["erase", "erase", "access", "Erase"])
    return {
        "request_id": request_id,
        "id": subject_id,
        "email": email,
        "request_type": request_type,
        "requested_at": _make_timestamp(rng, 2025),
    }


def _make_replies() -> list[dict]:
    """Generate replies on and around boundary dates, including duplicates, null timestamps and unknown request IDs."""
    rng = random.Random(8)
    start_date = datetime.datetime(2024, 12, 31)
    day_offsets = (0, 1, 31, 32, 33, 60, 79, 80)
    timestamps = [
        None,
        *(
            start_date + datetime.timedelta(day, hours=day % 2 * 23)
            for day in day_offsets
        ),
    ]
    replies = [
        {
            "reply_id": i,
            "request_id": rng.choice([None, *range(65)]),
            "answered_at": rng.choice(timestamps),
        }
        for i in range(80)
    ]
    return replies + replies[::6]


def _keys() -> list[dict]:
    keys = {
        subject_id: make_test_key(subject_id or 0)
        for subject_id in [*IDS[:-8], HOT_ID, 555]
    }
    keys |= {
        None: make_test_key(998),
        3: "revoked",
        4: "revoked",
        5: keys[5][:-1],
        6: keys[6] + "\n",
        7: keys[8],
        9: "",
    }
    return [
        {"id": subject_id, "encryption_key": key} for subject_id, key in keys.items()
    ]


def _make_name_words() -> list[dict]:
    stems = [a + b + c for a in "BDKLM" for b in "aeiou" for c in "lnrs"]
    return [
        {"word": stem + suffix, "word_kind": kind}
        for stem in stems
        for suffix, kind in (("a", "first"), ("ton", "last"))
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    updates = [_make_update(rng, i) for i in range(150)]
    requests = [_make_request(rng, i) for i in range(60)]
    rules = [
        ("support", "email", "clear"),
        ("support", "name_", "last4"),
        ("support", "telnr", "last4"),
    ]
    rules += [
        ("Support", "email", "hash"),
        ("Support", "tcnumber", "CLEAR"),
        ("night shift", "EMAIL", "clear"),
    ]
    values_by_kind = {
        "name": NAMES,
        "email": EMAILS,
        "phone": PHONES,
        None: NATIONAL_IDS,
    }
    cells = [(text, kind) for kind, texts in values_by_kind.items() for text in texts]
    pairs = [
        (rng.randrange(330), rng.randrange(330), rng.choice([None, True, False]))
        for _ in range(60)
    ]
    return {
        "customer_records": [_make_record(rng, i) for i in range(-5, 320)],
        "protected_customers": [_make_protected_record(rng, i) for i in range(200)],
        "encryption_keys": _keys(),
        "customer_updates": updates + updates[::9],
        "privacy_requests": requests + requests[::7],
        "request_replies": _make_replies(),
        "landing_lines": [
            {"file_name": name, "line_no": 10 * i - 5, "line_text": text}
            for name, lines in LANDING_FILES.items()
            for i, text in reversed(list(enumerate(lines)))
        ],
        "column_rules": [
            dict(zip(("reader_role", "field_name", "treatment"), rule))
            for rule in rules
        ],
        "reviewed_values": [
            {"value_id": i, "cell_text": text, "value_kind": kind}
            for i, (text, kind) in enumerate(cells)
        ],
        "reviewed_pairs": [
            {
                "pair_id": i,
                "left_record_id": left,
                "right_record_id": right,
                "same_person": is_match,
            }
            for i, (left, right, is_match) in enumerate(pairs)
        ],
        "fake_words": _make_name_words(),
    }


def make_minimal_tables() -> dict[str, list[dict]]:
    """Return empty tables, except for the name vocabulary and one header-only landing file."""
    header = {
        "file_name": "20250301_empty.csv",
        "line_no": 1,
        "line_text": STANDARD_HEADER,
    }
    return {name: [] for name in TABLE_SCHEMAS} | {
        "fake_words": _make_name_words(),
        "landing_lines": [header],
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> None:
    for name, rows in tables.items():
        columns = (column.split(" ") for column in TABLE_SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
