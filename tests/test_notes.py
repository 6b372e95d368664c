"""Redaction and replacement of PII in free-text notes. All personal data is fictional."""

import random
import re

from cloakroom.operators.note_names import replace_other_names
from cloakroom.operators.notes import replace_contact_values
from cloakroom.plans import copies
from cloakroom.queries import anonymization
from tests.helpers import assert_same_rows, index_by, normalize, collect_rows

REDACTION_PLACEHOLDERS = [
    ("email", "[EMAIL]"),
    ("name_", "[NAME]"),
    ("telnr", "[PHONE]"),
    ("tcnumber", "[ID]"),
]


def test_scrub_notes(spark, data):
    def scrub(row):
        note, total = row["note"], 0
        for name, placeholder in REDACTION_PLACEHOLDERS:
            if len(value := (row[name] or "").strip(" ")) >= 5:
                note, count = re.subn(
                    re.escape(value), placeholder, note, flags=re.ASCII | re.IGNORECASE
                )
                total += count
        return {"record_id": row["record_id"], "note": note, "replacements": total}

    expected = (
        scrub(row) for row in data["customer_records"] if row["note"] is not None
    )
    assert_same_rows(anonymization.scrub_notes(spark, data.dir), expected)


def test_contact_values_get_same_fakes_in_notes_and_columns(frame, anonymizer):
    def build_note(row):
        template = (
            "<{email}>, {filler} {email}.\nCall {telnr}, card {tcnumber}. 1234567890123"
        )
        return template.format(**row, filler="x" * 9_000)

    phones = ["099912345678", "+99912345678", "0999 1234 5678", "(0999) 1234-5678"]
    rows = [
        {
            "record_id": n,
            "email": "şu.12345678901@mail.test",
            "tcnumber": "01234567890",
            "telnr": phone,
        }
        for n, phone in enumerate(phones)
    ]
    records = frame(
        "customer_records",
        [
            *(row | {"note": build_note(row)} for row in rows),
            {"record_id": 9, "note": ""},
        ],
    )
    anonymized = collect_rows(anonymizer.anonymize(records.filter("note != ''")))
    expected = [(row["record_id"], build_note(row), 4) for row in anonymized] + [
        (9, "", 0)
    ]
    assert sorted(replace_contact_values(records, anonymizer).collect()) == expected


def test_no_original_contact_values_remain_in_notes(spark, data):
    result = collect_rows(
        anonymization.replace_contact_values_in_notes(spark, data.dir)
    )
    assert len(result) == sum(
        row["note"] is not None for row in data["customer_records"]
    )
    assert not any(
        re.search(r"\w@\w+\.(test|example)\b", row["note"]) for row in result
    )
    records = index_by("record_id", data["customer_records"])
    for row in result:
        originals = (
            normalize(records[row["record_id"]][name] or "")
            for name in ("email", "tcnumber", "telnr")
        )
        assert not [
            value
            for value in originals
            if len(value) >= 5 and value in normalize(row["note"])
        ], row["note"]


def test_malformed_third_party_contact_values_are_replaced(frame, anonymizer):
    values = [
        "123 4567 8901",
        "1234567890",
        "ada.stone at mail.test",
        "ada[at]mail.test",
        "ada@@mail.test",
    ]
    records = frame(
        "customer_records",
        [{"record_id": n, "note": f"Try {value}."} for n, value in enumerate(values)],
    )
    for row in replace_contact_values(records, anonymizer).collect():
        assert re.fullmatch(r"Try (\d{3}-\d\d-\d{4}|\S+@example\.\w+)\.", row.note)


def test_anonymized_copies_and_samples_have_null_notes(given, warehouse, anonymizer):
    copies.write_anonymized_copies(
        {"linked": given("customer_records")}, warehouse, anonymizer
    )
    copies.write_anonymized_samples(
        {"sampled": given("customer_records")}, warehouse, anonymizer, share=0.5
    )
    for name in ("linked", "sampled"):
        assert warehouse.table(name).read().select("note").distinct().collect() == [
            (None,)
        ]


def replace(frame, anonymizer, notes, own="Ada Stone", others=()):
    """Replace third-party names in one customer's notes and return (note, replacement count) pairs.

    The known names come from a few other customers and one reviewed name.
    """
    others = [
        "Daçiv Şolağlo",
        "Daçiv Şolağlo",
        "Mira Benson",
        "Anna Maria Rossi",
        *others,
    ]
    records = [
        {"record_id": -1 - n, "id": 10 + others.index(name), "name_": name}
        for n, name in enumerate(others)
    ]
    records += [
        {"record_id": n, "id": 1, "name_": own, "note": note}
        for n, note in enumerate(notes)
    ]
    reviewed = frame(
        "reviewed_values", [(1, "Otto Lindqvist", "name"), (2, "Blue Parcel", "other")]
    )
    result = index_by(
        "record_id",
        replace_other_names(frame("customer_records", records), reviewed, anonymizer),
    )
    return [(result[n]["note"], result[n]["replacements"]) for n in range(len(notes))]


def test_every_spelling_of_a_name_gets_the_same_fake(frame, anonymizer):
    spellings = [
        "Daçiv Şolağlo",
        "DAÇİV ŞOLAĞLO",
        "daciv solaglo",
        "Dac\u0327iv S\u0327olag\u0306lo",
        "Даçив Şолаğло",
    ]
    spellings += [
        "Şolağlo, Daçiv",
        "Şolağlo Daçiv",
        'Daçiv "Daç" Şolağlo',
        "Daçiv\u00a0Şolağlo",
        "Daçiv  Şolağlo",
    ]
    spellings += [
        "DaçivŞolağlo",
        "Daçiv olağlo",
        "Daçvi Şolağlo",
        "Daçiv Şolaxğlo",
        "Daçiv\nŞolağlo",
    ]
    ((note, count),) = set(
        replace(
            frame, anonymizer, [f"🙂 Left with {name} (0999)." for name in spellings]
        )
    )
    assert count == 1 and re.fullmatch(
        r"🙂 Left with [A-Z]\w+a [A-Z]\w+ton \(0999\)\.", note
    )


def test_own_name_and_non_name_text_are_unchanged(frame, anonymizer):
    notes = [
        "",
        "?!",
        "Ada Stone signed.",
        "STONE, ADA signed",
        "Ada Stonee signed",
        "The Blue Parcel came late.",
    ]
    notes += ["A. Stone signed", "Mrs Stone signed"]
    assert replace(frame, anonymizer, notes) == [(note, 0) for note in notes]


def test_replaces_names_of_any_length_and_abbreviated_forms(frame, anonymizer):
    spellings = {
        "Eda Kul": ["Eda Kull"],
        "Juan Carlos de Silva": [
            "Juan Carlos de Silva",
            "juan carlos de silvo",
            "Jaun Carlos de Silva",
        ],
        "Madonna": ["Madonna", "madonna", "Madona"],
        "Mira Benson": ["mira bensen", "M. Benson", "M.Benson", "Mira J. Benson"],
        "Ana " + "Wolfeschlegelstein" * 4: ["Anna " + "Wolfeschlegelstein" * 4],
    }
    fakes = anonymizer.anonymize(
        frame("real string, name_ string", [(name, name.lower()) for name in spellings])
    )
    cases = {
        f"Ask {variant} first.": f"Ask {fake} first."
        for name, fake in fakes.collect()
        for variant in spellings[name]
    }
    cases["Ask Mrs Benson first."] = cases["Ask M. Benson first."].replace(
        "Ask", "Ask Mrs"
    )
    assert replace(frame, anonymizer, list(cases), others=spellings) == [
        (note, 1) for note in cases.values()
    ]


def test_exact_match_on_other_customer_is_not_treated_as_own_name(frame, anonymizer):
    notes = ["Ali Can", "Ali Canden", "Ali Candan", "Ali Candann"]
    result = replace(
        frame,
        anonymizer,
        notes,
        own="Ali Candan",
        others=["Ali Can", "Ali Canden", "Ali"],
    )
    assert [count for _, count in result] == [1, 1, 0, 0]


def test_recall_and_precision_on_varied_sentence_templates(
    frame, anonymizer, larger_sample
):
    templates = [
        "Spoke to {} (sister) about the refund; no action needed.",
        "{}'s order was mixed up with this one",
        "URGENT: do not share details with {}!",
        "cc: accounts, {}, warehouse",
        "Keys are with the neighbour - {} - until Monday.\nRing twice.",
    ]
    transforms = [str, str.upper, str.lower, lambda name: name[:-2] + name[-1]]
    transforms.append(lambda name: f"{name[0]}. {name.split()[1]}")
    non_names = [
        "the Finance Team",
        "Customer Service",
        "a colleague",
        "Black Friday",
        "nobody",
        "Plan B",
    ]
    records = [
        {key: row[key] for key in ("record_id", "id", "name_")}
        for row in larger_sample["customer_records"]
    ]
    names = sorted(
        {
            row["name_"]
            for row in records
            if re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+", row["name_"] or "")
        }
    )
    rng = random.Random(5)
    mentions = [
        rng.choice(transforms)(rng.choice(names)) for _ in range(300)
    ] + non_names * 10
    notes = [
        {"record_id": -1 - n, "note": rng.choice(templates).format(text)}
        for n, text in enumerate(mentions)
    ]
    replaced = replace_other_names(
        frame("customer_records", records + notes),
        frame("reviewed_values", []),
        anonymizer,
    )
    for row in replaced.collect():
        text = mentions[-1 - row.record_id]
        assert (row.replacements, text.split()[-1] in row.note) == (
            (0, True) if text in non_names else (1, False)
        ), row


def test_names_are_found_anywhere_in_a_long_note(frame, anonymizer):
    filler = "and so on, " * 3_000
    names = [
        "Mira Benson",
        "Otto Lindqvist",
        "Anna Maria Rossi",
        "Mira Lindqvist",
        "Mira Benson",
    ]
    ((note, count),) = replace(frame, anonymizer, [f"; {filler}".join(names)])
    fakes = anonymizer.anonymize(
        frame("name_ string", [(name.lower(),) for name in names])
    )
    assert count == 5 and note.split(f"; {filler}") == [
        row.name_ for row in fakes.collect()
    ]


def test_recall_and_precision_on_the_sample(spark, larger_sample):
    result = index_by(
        "record_id", anonymization.replace_third_party_names(spark, larger_sample.dir)
    )
    notes = [
        row for row in larger_sample["customer_records"] if row["note"] is not None
    ]
    assert len(result) == len(notes)
    fake_words = {row["word"] for row in larger_sample["fake_words"]}
    recipients = [
        name
        for row in result.values()
        for name in re.findall(r"Parcel left with ([^(.]*)", row["note"])
    ]
    assert (
        sum(set(name.split()) <= fake_words for name in recipients)
        >= 0.97 * len(recipients)
        > 0
    )
    negatives = [row for row in notes if "Parcel left with" not in row["note"]]
    assert sum(
        result[row["record_id"]]["note"] == row["note"] for row in negatives
    ) >= 0.99 * len(negatives)
