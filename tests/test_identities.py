"""Test patient record linkage and fuzzy matching against brute-force results. All names are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from chartlake.operators.components import connected_components
from chartlake.operators.name_matching import LONG_NAME_THRESHOLD
from chartlake.plans.silver.identities import (
    link_patient_identities,
    near_duplicate_patients,
)
from chartlake.plans.silver.mending import match_misspelled_keys
from tests.support import assert_matches_spec, query, collect_sorted_rows, write_tables


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_near_duplicates(data_dir: str) -> list[tuple]:
    patients_by_birthdate = defaultdict(set)
    valid_filter = "patient || first || last IS NOT NULL AND born NOT IN ('1900-01-01', '2099-12-31')"
    rows = query(
        data_dir,
        f"SELECT patient, born, first, last FROM patient_rows WHERE {valid_filter}",
    )
    for patient, birthdate, first, last in rows:
        patients_by_birthdate[birthdate].add(
            (patient, first.strip(" ").lower(), last.strip(" ").lower())
        )
    min_distances = {}
    for candidates in patients_by_birthdate.values():
        for left, right in combinations(sorted(candidates), 2):
            if (
                left[0] != right[0]
                and abs(len(left[1] + left[2]) - len(right[1] + right[2])) <= 2
            ):
                distance = edit_distance(left[1], right[1]) + edit_distance(
                    left[2], right[2]
                )
                min_distances[left[0], right[0]] = min(
                    distance, min_distances.get((left[0], right[0]), distance)
                )
    return sorted(
        (*pair, distance) for pair, distance in min_distances.items() if distance <= 2
    )


def test_finds_near_duplicates_across_name_lengths(spark, tmp_path):
    rng, alphabet = random.Random(3), "abé😀"

    def add_typos(name: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            position = rng.choice([0, len(name), rng.randint(0, len(name))])
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randint(0, 1) :]
            )
        return rng.choice([name, name.upper(), f" {name} "])

    patients = []
    for group_id, length in enumerate(
        [1, 2, 3, 6, 14, *range(LONG_NAME_THRESHOLD - 3, LONG_NAME_THRESHOLD + 7), 90]
        * 3
    ):
        full_name = "".join(rng.choices(alphabet, k=length))
        split_at = rng.randint(0, length)
        for _ in range(14):
            names = {
                "first": add_typos(full_name[:split_at] or " "),
                "last": add_typos(full_name[split_at:] or " "),
            }
            patients.append(
                {
                    "patient": f"k{rng.randrange(500)}",
                    "birthdate": f"19{group_id + 10}-01-01",
                    **names,
                }
            )
    patients += [
        {"patient": key, "birthdate": "1900-01-01", "first": "Same", "last": "Name"}
        for key in "xy"
    ]
    data_dir = write_tables(tmp_path, patients=patients)

    expected = reference_near_duplicates(data_dir)
    assert {distance for _, _, distance in expected} == {0, 1, 2}
    assert (
        sorted(collect_sorted_rows(near_duplicate_patients(spark, data_dir)))
        == expected
    )


def test_finds_near_duplicates_in_generated_tables(spark, generated):
    assert sorted(
        collect_sorted_rows(near_duplicate_patients(spark, generated))
    ) == reference_near_duplicates(generated)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    chain, star, cycle = (
        rng.sample(range(start, start + size), size)
        for start, size in ((0, 300), (1000, 100), (2000, 20))
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (5000, 5000),
    ]
    roots_df = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert sorted(collect_sorted_rows(roots_df)) == sorted(
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node > min(nodes)
    )


def test_identifier_shared_by_more_than_ten_keys_is_not_linked(spark, tmp_path):
    patients = [{"patient": f"ten{i}", "member_no": "shared"} for i in range(10)] * 2
    patients += [{"patient": f"eleven{i}", "record_no": "shared"} for i in range(11)]
    identities = link_patient_identities(
        spark, write_tables(tmp_path, patients=patients)
    ).collect()
    assert {(row.patient[:3], row.key_count) for row in identities} == {
        ("ten", 10),
        ("ele", 1),
    }


def test_misspelled_key_is_matched_only_when_unambiguous(spark, tmp_path):
    known_keys = [
        "abcdefgh-1",
        "abcdefgh-22",
        "abcdefgh-23",
        "abcdefgh-30",
        "ABCDEFGH-30",
        "abcdefgh-4",
        "abcdefgh-44",
    ]
    expected = {
        " ABCDEFGH-1 ": ("respelled", "abcdefgh-1"),
        "Abcdefgh-4": ("respelled", "abcdefgh-4"),
        "Abcdefgh-30": ("ambiguous", None),
        "abcdefgh-3": ("ambiguous", None),
        "abcdefgh-2": ("ambiguous", None),
        "abcdefgh-0": ("unmatched", None),
        "abcdefgh-5": ("unmatched", None),
        "ZYXWVUTS": ("completed", "zyxwvuts-1"),
        "zyxwvut": ("unmatched", None),
    }
    data_dir = write_tables(
        tmp_path,
        patients=[{"patient": key} for key in (*known_keys, "zyxwvuts-1", None)],
        observations=[{"patient": key} for key in (*expected, *known_keys, None)],
    )
    matches_df = match_misspelled_keys(spark, data_dir)
    assert {
        row.patient: (row.outcome, row.listed_patient) for row in matches_df.collect()
    } == expected
    assert_matches_spec(match_misspelled_keys, matches_df, data_dir)
