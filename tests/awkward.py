"""Generators for small test tables in which nearly every row is an edge case.

All data, including the malformed JSON, is synthetic. IDs and strings are sampled from short lists
so that duplicates, ties and conflicts are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

IDS = [0, 0, 0, -7, 2**63 - 1, -(2**63), 65_535, 65_536, *range(1, 14)]
ABILITY_IDS = [*IDS, *range(100, 4_000_000, 50_000)]
NAMES = [
    "",
    " ",
    "Ada",
    "ada",
    "Ada ",
    "Ádá",
    " Ada",
    "Zed",
    "Юна",
    "カイ",
    'a,"b"\n',
    "🌀" * 100,
]
TIERS = [
    None,
    "",
    "Unknown",
    "unknown ",
    "Epic",
    "EPIC",
    "épic ",
    " Epic",
    "Rare",
    "Common",
    "Odd",
]
CATEGORIES = [
    None,
    "",
    " ",
    "Unknown",
    "UNKNOWN",
    "Tank",
    "tank ",
    "Tänk",
    "Mender",
    "tier",
]
DESCRIPTIONS = [None, "", "Heals.", "heals.", 'Says "hi"\\\r\n<b>twice</b> 🌀']
CORRUPT_PAGES = [
    "",
    "[]",
    "null",
    '{"list": {}}',
    '{"list": [7]}',
    '{"list": []} x',
    '{"list": [',
]
BODIES = [
    "{}",
    " [1, 2]\n",
    "0",
    "null",
    '"text"',
    '{"a": 1, "a": 2}',
    '{"list": []}\r\n',
]
BAD_BODIES = [None, "", " ", "{", "{} {}", "1, 2", "<html>", "{'a': 1}"]

# 02:30 on this date does not exist in New York because of the daylight saving time transition.
START = datetime(2024, 3, 10, 2, 30)


def _drop_random_keys(rng: Random, fields: dict, keep: tuple[str, ...] = ()) -> dict:
    return {
        key: value
        for key, value in fields.items()
        if key in keep or rng.random() < 0.85
    }


def _generate_ability(rng: Random) -> dict | None:
    ability_id = rng.choice(ABILITY_IDS)
    fields = {
        "id": rng.choice([ability_id] * 8 + [str(ability_id), None, "n/a", 1.5]),
        "name": rng.choice([*NAMES, None, 42, "é" * 101]),
        "description": rng.choice(DESCRIPTIONS),
        "extra": rng.choice([None, 1, {"id": 3}]),
    }
    return _drop_random_keys(rng, fields) if rng.random() < 0.95 else None


def _generate_entry(rng: Random, is_valid: bool) -> dict | None:
    entity_id = rng.choice(IDS)
    fields = {
        "id": rng.choice([entity_id, str(entity_id)]),
        "name": rng.choice(NAMES[:4]),
        "rarity": rng.choice([None, {}, *({"name": tier} for tier in TIERS)]),
        "class": {"name": rng.choice(CATEGORIES), "Name": "other"},
        "starPowers": [_generate_ability(rng) for _ in range(rng.randrange(3))],
        "gadgets": rng.choice([None, [_generate_ability(rng)]]),
    }
    fields = _drop_random_keys(rng, fields, keep=("id", "name"))
    if is_valid or rng.random() < 0.6:
        return fields
    invalid_overrides = [
        {"id": None},
        {"id": 2**63},
        {"name": "x" * 101},
        {"class": {"name": " " * 51}},
    ]
    return rng.choice([None, *(fields | override for override in invalid_overrides)])


def _generate_document(rng: Random, is_valid: bool = True) -> str:
    if not is_valid and rng.random() < 0.3:
        return rng.choice(CORRUPT_PAGES)
    entries = [_generate_entry(rng, is_valid) for _ in range(rng.randrange(6))]
    return json.dumps({"list": entries}, ensure_ascii=rng.random() < 0.5)


def _generate_archive_rows(rng: Random) -> list[tuple]:
    """Generate snapshots that are late, empty or mixed-source, or that share a timestamp or ID."""
    snapshot_offsets = [
        (1, 0),
        (2, 9),
        (3, 4),
        (5, 9),
        (6, 20),
        (6, 36),
        (7, 30),
        (8, 50),
        (9, 50),
        (10, 45),
    ]
    rows = []
    for snapshot_id, day_offset in snapshot_offsets:
        sources = rng.choice(
            [["catalog"], ["catalog", "preview"], ["Catalog", "publisher"]]
        )
        is_valid = snapshot_id not in (3, 7, 8)
        for _ in range(rng.randrange(3, 7)):
            payload = "{}" if day_offset == 20 else _generate_document(rng, is_valid)
            extraction_date = START + timedelta(days=day_offset)
            rows.append(
                (
                    snapshot_id,
                    20 - len(rows),
                    rng.choice(sources),
                    extraction_date,
                    payload,
                    None,
                )
            )
    return rows


def _generate_response_rows(rng: Random) -> list[tuple]:
    rows = []
    for response_id in range(-2, 40):
        run_id = rng.randrange(6)
        is_failure = run_id in (1, 4) and rng.random() < 0.7
        status = rng.choice(
            [None, 400, 499, 500, 599, 200, 200] if is_failure else [200, 399, 600]
        )
        valid_body = rng.choice(BODIES) if run_id < 3 else _generate_document(rng)
        body = rng.choice(BAD_BODIES) if is_failure else valid_body
        delay = timedelta(
            days=20 * run_id, minutes=rng.randrange(90), microseconds=999_999
        )
        rows.append(
            (response_id, run_id, rng.choice(["a", "A"]), START + delay, status, body)
        )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, with exact duplicates where allowed."""
    rng = Random(seed)
    choice = rng.choice

    def generate_audit_timestamps() -> tuple:
        return choice([None, datetime(2023, 1, 1)]), choice(
            [None, datetime(2023, 6, 1)]
        )

    def generate_silver_abilities() -> list[tuple]:
        ids = rng.sample(sorted(set(ABILITY_IDS)), 45)
        return [
            (
                key,
                choice(IDS),
                choice(NAMES),
                choice(DESCRIPTIONS),
                *generate_audit_timestamps(),
            )
            for key in ids
        ]

    def generate_staged_rows(*column_values: list) -> list[tuple]:
        dates = [START + timedelta(days=day_offset) for day_offset in range(5)]
        return [
            (stage_id, choice(dates), *map(choice, column_values))
            for stage_id in range(90)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=10) + [rows[3]] * (len(rows) // 2)

    names = [*NAMES, None, "x" * 100 + " "]
    ability_column_values = [*ABILITY_IDS, None], [*IDS, None, 99], names, DESCRIPTIONS
    tables = {
        "api_responses": add_duplicates(_generate_response_rows(rng)),
        "bronze_pages": _generate_archive_rows(rng),
        "silver_entity": [
            (
                key,
                choice(NAMES),
                choice(TIERS),
                choice(CATEGORIES),
                *generate_audit_timestamps(),
            )
            for key in sorted({*IDS, *range(20, 50)} - {2, 5, 11})
        ],
        "silver_power": generate_silver_abilities(),
        "silver_gadget": generate_silver_abilities(),
        "staged_entity": add_duplicates(
            generate_staged_rows([*IDS, None], names, [*TIERS, "t" * 51], CATEGORIES)
        ),
        "staged_power": add_duplicates(generate_staged_rows(*ability_column_values)),
        "staged_gadget": add_duplicates(generate_staged_rows(*ability_column_values)),
        "entity_removals": add_duplicates(
            [
                (removal_id, key, START)
                for removal_id, key in enumerate([None, 0, 2, 3, 3, 100, -7])
            ]
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
