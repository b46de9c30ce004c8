"""Pure-Python reference implementation of the parsing and load rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple


class Entry(NamedTuple):
    id: int | None
    name: str | None
    tier: str | None
    category: str | None
    # (kind, position, id, name, description)
    abilities: list[tuple]

    def is_valid(self) -> bool:
        label_lengths_valid = (
            len(self.tier or "") <= 50 and len(self.category or "") <= 50
        )
        return (
            None not in (self.id, self.name)
            and len(self.name) <= 100
            and label_lengths_valid
        )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def is_json(text: str | None) -> bool:
    try:
        json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return False
    return True


def _require_type(value, expected_type: type):
    if value is not None and not isinstance(value, expected_type):
        raise ValueError(value)
    return value or expected_type()


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _parse_id(value) -> int | None:
    if not re.fullmatch("-?(0|[1-9][0-9]*)", _text(value) or ""):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def _parse_entry(item: dict) -> Entry:
    abilities = []
    for kind, key in (("power", "starPowers"), ("gadget", "gadgets")):
        for position, element in enumerate(_require_type(item.get(key), list)):
            get_field = _require_type(element, dict).get
            text_fields = _text(get_field("name")), _text(get_field("description"))
            abilities.append((kind, position, _parse_id(get_field("id")), *text_fields))
    labels = (
        _text(_require_type(item.get(key), dict).get("name"))
        for key in ("rarity", "class")
    )
    return Entry(_parse_id(item.get("id")), _text(item.get("name")), *labels, abilities)


def parse_page(payload: str) -> list[Entry] | None:
    """Parse a page into its entries, or return None if the payload is corrupt."""
    if not is_json(payload) or not isinstance(document := json.loads(payload), dict):
        return None
    try:
        return [
            _parse_entry(_require_type(item, dict))
            for item in _require_type(document.get("list"), list)
        ]
    except ValueError:
        return None


def iter_populated_keys(payload: str) -> Iterator[tuple[str, str]]:
    """Yield (level, key) for each non-null field in a page. Corrupt pages yield nothing."""
    if parse_page(payload) is None:
        return
    document = json.loads(payload)
    objects = [("document", document)]
    for item in filter(None, document.get("list") or ()):
        objects += [
            ("entry", item),
            ("rarity", item.get("rarity")),
            ("class", item.get("class")),
        ]
        objects += [("power", element) for element in item.get("starPowers") or ()]
        objects += [("gadget", element) for element in item.get("gadgets") or ()]
    for level, fields in objects:
        yield from (
            (level, key) for key, value in (fields or {}).items() if value is not None
        )


def load_snapshots_sequentially(
    pages: Iterable[tuple], lenient: bool = False
) -> list[tuple]:
    """Load the archived snapshots in order, row by row, and return the union of the silver tables."""
    silver = {}
    sorted_pages = sorted(pages, key=lambda page: (page[3], page[0], page[1]))
    for (date, _), snapshot_pages in groupby(
        sorted_pages, key=lambda page: (page[3], page[0])
    ):
        parsed_pages = [parse_page(page[4]) for page in snapshot_pages]
        entries = [entry for page in parsed_pages for entry in page or ()]
        if not lenient and (
            None in parsed_pages or not all(entry.is_valid() for entry in entries)
        ):
            continue
        previous_silver = dict(silver)
        for entry in filter(Entry.is_valid, entries):
            new_values = (None, entry.name, entry.tier, entry.category, None)
            *old_values, created_at, updated_at = previous_silver.get(
                ("entity", entry.id), (date, date)
            )
            is_unchanged = tuple(old_values) == new_values
            silver["entity", entry.id] = (
                *new_values,
                created_at,
                updated_at if is_unchanged else date,
            )
            for kind, _, ability_id, name, description in entry.abilities:
                row = (
                    entry.id,
                    (name or "")[:100],
                    None,
                    None,
                    description,
                    date,
                    date,
                )
                silver.setdefault((kind, ability_id), row)
    return [(*key, *row) for key, row in silver.items() if key[1] is not None]
