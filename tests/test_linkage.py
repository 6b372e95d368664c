"""Record linkage and near-duplicate detection on inputs that are hard for distributed algorithms."""

import datetime
import itertools
import random

import pytest

from cloakroom.operators.linkage import find_erasure_candidates, subject_groups
from cloakroom.operators.near_duplicates import find_near_duplicate_customers


def build_linked_records(frame, links):
    """Build customer records in which the ids in each group of `links` share an email address."""
    id_emails = [
        (subject, f"shared{link_index}@mail.test")
        for link_index, ids in enumerate(links)
        for subject in ids
    ]
    return frame(
        "customer_records",
        [
            {"record_id": n, "id": row[0], "email": row[1]}
            for n, row in enumerate(id_emails)
        ],
    )


def test_subject_groups_handle_long_chains_hubs_and_placeholders(frame):
    shuffled_ids = random.Random(1).sample(range(1_000, 1_300), 300)
    chain_edges = [
        *itertools.pairwise(shuffled_ids),
        *itertools.pairwise(range(2_000, 2_200)),
    ]
    hub_edges = [(3_500, spoke) for spoke in range(3_000, 3_500)]
    groups = subject_groups(
        build_linked_records(
            frame, [*chain_edges, *hub_edges, range(20), range(100, 121)]
        )
    )
    expected = [
        range(1_000, 1_300),
        range(2_000, 2_200),
        range(3_000, 3_501),
        range(20),
        *([n] for n in range(100, 121)),
    ]
    assert sorted(groups.collect()) == sorted(
        (subject, min(ids), len(ids)) for ids in expected for subject in ids
    )


@pytest.mark.parametrize("size", [8, 9, 41])
def test_erasure_candidates_use_shortest_path_in_cycle(frame, size):
    cycle_records = build_linked_records(
        frame, [(subject, (subject + 1) % size) for subject in range(size)]
    )
    requests = frame(
        "privacy_requests",
        [(1, 0, None, "erase"), (2, 3, None, "erase"), (3, 999, None, "erase")],
    )
    expected = [
        (request_id, subject, min((subject - start) % size, (start - subject) % size))
        for request_id, start in ((1, 0), (2, 3))
        for subject in range(size)
    ]
    assert (
        sorted(find_erasure_candidates(cycle_records, requests).collect()) == expected
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 5, 10_000])
def test_near_duplicates_match_brute_force_for_each_candidate_filter(frame, crowd):
    rng = random.Random(2)
    names = ["".join(rng.choices("aş🙂", k=rng.randint(1, 11))) for _ in range(350)]
    birth_date = datetime.date(1980, 1, 1)
    records = [
        {"record_id": n, "id": n, "name_": name, "birth_date": birth_date}
        for n, name in enumerate(names)
    ]
    pairs = (
        (a, b, edit_distance(names[a], names[b]))
        for a, b in itertools.combinations(range(len(names)), 2)
    )
    result = find_near_duplicate_customers(frame("customer_records", records), crowd)
    assert sorted(result.collect()) == [pair for pair in pairs if pair[2] <= 2]
