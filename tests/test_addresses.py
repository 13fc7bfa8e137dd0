"""Test address resolution on synthetic addresses with injected typos and known ground truth."""

import math
import random
from collections import Counter

import pytest

from propmart.plans.registers.addresses import MENTION_COLUMNS
from propmart.plans.registers.queries import resolve_addresses
from tests.support import query_records, work_done, write_data_folder

# Maps each true address to its flat rows, formatted as commune|parcel|number|suffix|code|name, then
# the former commune and parcel. Commune OLD has merged into MID, and MID into NEW.
ADDRESSES = {
    "spelt many ways": [
        "NEW|P1|12||0010|AVENUE DE L'ÉGLISE SAINT-JEAN",
        "NEW|P1|12||0010|AVENUE DE L'ÉGLISE SAINT-JEAN",
        "NEW|P2|012||0010|Av. de l'Eglise St Jean",
        "NEW|P3|12||0010|AVENUE DE L'EGLSIE SAINT-JEAN",
        "NEW|P4|12|||avenue de l'e\N{COMBINING ACUTE ACCENT}glise saint-jean",
        "NEW|P1|12|||AVENUE DE L'EGLISE SAINT-JEN",
        "NEW|P5|12||0010|NA",
        "NEW|P1|||0010|AVENUE DE L'ÉGLISE SAINT-JEAN",
    ],
    "next door": [
        "NEW|P6|12|bis|0010|AVENUE DE L'ÉGLISE SAINT-JEAN",
        "NEW|P6|12B||0010|AVENUE DE L'ÉGLISE SAINT-JEAN",
    ],
    "same name, other street": ["NEW|P7|12||0500|AVENUE DE L'ÉGLISE SAINT-JEAN"],
    "same name and code, other commune": [
        "FAR|P8|12||0010|AVENUE DE L'ÉGLISE SAINT-JEAN"
    ],
    "same code, brought in by two mergers": [
        "OLD|O1|12||0010|RUE DU MOULIN",
        "MID|M1|12||0010|R DU MOULIN|OLD|O1",
        "NEW|N1|12||0010|RUE DU MOULIN|MID|M1",
        "NEW|N2|12||0777|RUE DU MOULIN|MID|N1",
        "NEW|N3|12||0010||MID|N1",
    ],
}
COLUMNS = (*MENTION_COLUMNS, "ancien_code_commune", "ancien_id_parcelle")


def parse_address_mention(text):
    return tuple(part or None for part in text.split("|")[: len(MENTION_COLUMNS)])


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    mentions = [text for variants in ADDRESSES.values() for text in variants] + [
        "NEW|P9|3|||"
    ]
    stored_sale = {
        "id_parcelle": "O0",
        "adresse_numero": "12",
        "adresse_code_voie": "0010",
    }
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("addresses"),
        mutation_rows=[dict(zip(COLUMNS, text.split("|"))) for text in mentions],
        rel_mutation=[stored_sale | {"id_mutation": "S1"}],
        rel_parcelle=[
            {"id_parcelle": "O0", "code_commune": "OLD"},
            {"id_parcelle": "O1", "code_commune": "OLD", "ancien_id_parcelle": "O0"},
        ],
        rel_voie=[
            {
                "adresse_code_voie": "0010",
                "adresse_nom_voie": "QUAI",
                "code_commune": "FAR",
            }
        ],
    )
    rows = resolve_addresses(spark, data_dir).collect()
    return {tuple(row[column] for column in MENTION_COLUMNS): row for row in rows}


def test_each_address_resolves_to_one_unique_id(resolved):
    ids_by_address = {
        address: {resolved[parse_address_mention(text)].address_id for text in variants}
        for address, variants in ADDRESSES.items()
    }
    assert {
        address: len(ids) for address, ids in ids_by_address.items()
    } == dict.fromkeys(ADDRESSES, 1)
    assert len(set.union(*ids_by_address.values()) - {None}) == len(ADDRESSES)


def test_stored_sale_resolves_street_via_renumbered_parcel(resolved):
    stored_sale = resolved[parse_address_mention("OLD|O0|12||0010|")]
    assert (
        stored_sale.address_id
        == resolved[parse_address_mention("NEW|N1|12||0010|RUE DU MOULIN")].address_id
    )
    assert (stored_sale.current_commune, stored_sale.street_name) == (
        "NEW",
        "RUE DU MOULIN",
    )


def test_canonical_street_name_is_most_frequent_spelling(resolved):
    misspelt = resolved[
        parse_address_mention("NEW|P3|12||0010|AVENUE DE L'EGLSIE SAINT-JEAN")
    ]
    assert misspelt.street_name == "AVENUE DE L EGLISE SAINT JEAN"


def test_mention_without_street_has_null_address_id(resolved):
    assert resolved[parse_address_mention("NEW|P9|3|||")].address_id is None


def test_each_input_row_is_counted_once(spark, awkward_dir):
    actual = resolve_addresses(spark, awkward_dir).collect()
    input_count = len(query_records("raw_rows", awkward_dir)) + len(
        query_records("sale_prices", awkward_dir)
    )
    assert sum(row.row_count for row in actual) == input_count
    assert len(
        {tuple(row[column] for column in MENTION_COLUMNS) for row in actual}
    ) == len(actual)


def get_address_ids(spark, data_dir, mentions):
    """Return the resolved address ID for each of ``mentions``, in input order."""
    rows = [dict(zip(COLUMNS, text.split("|"))) for text in mentions]
    resolved_rows = resolve_addresses(
        spark, write_data_folder(data_dir, mutation_rows=rows)
    ).collect()
    ids = {
        tuple(row[column] for column in MENTION_COLUMNS): row.address_id
        for row in resolved_rows
    }
    return [ids[parse_address_mention(text)] for text in mentions]


def test_rare_mislabeled_rows_do_not_merge_distinct_streets(spark, tmp_path):
    valid_mentions = ["C|P1|1||0010|RUE DU MOULIN", "C|P2|1||0020|AVENUE FOCH"] * 20
    mislabeled_mentions = ["C|P1|1||0010|AVENUE FOCH", "C|P2|1||0010|AVENUE FOCH"]
    ids = get_address_ids(spark, tmp_path, valid_mentions + mislabeled_mentions)
    assert ids[0] != ids[1] and len(set(ids)) == 2


@pytest.mark.parametrize("size", [3000, 30_000])
def test_precision_and_recall_with_one_percent_noise(spark, tmp_path, size):
    rng = random.Random(size)
    true_labels = []
    mentions = []
    names = [f"RUE {''.join(rng.choices('BCFGHJKMNPQVWXZ', k=9))}" for _ in range(40)]
    for _ in range(size):
        street, number = rng.randrange(len(names)), rng.randint(1, 15)
        code, name_index = (
            rng.randrange(len(names)) if rng.random() < 0.005 else street for _ in "ab"
        )
        true_labels.append((street, number))
        mentions.append(f"C|P{street}-{number}|{number}||{code:04}|{names[name_index]}")
    ids = get_address_ids(spark, tmp_path, mentions)

    def count_pairs(labels):
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    true_positives = count_pairs(zip(true_labels, ids))
    assert true_positives >= 0.97 * count_pairs(
        ids
    ) and true_positives >= 0.97 * count_pairs(true_labels)


def test_shuffle_volume_is_bounded_for_unambiguous_addresses(spark, tmp_path):
    mentions = [
        f"C|P{number}|{number + 1}||0010|RUE DU MOULIN" for number in range(3000)
    ]
    rows = [
        dict(zip(MENTION_COLUMNS, parse_address_mention(text)), row_order=n)
        for n, text in enumerate(mentions)
    ]
    with work_done(spark) as metrics:
        actual = resolve_addresses(
            spark, write_data_folder(tmp_path, mutation_rows=rows)
        ).collect()
    assert len({row.address_id for row in actual}) == len(rows)
    assert metrics["shuffled"] < 10 * len(rows)
