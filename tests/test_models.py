"""Tests for the category classifier, theme clustering and the kit-size model."""

from __future__ import annotations
from itertools import product
from random import Random

import numpy as np
import pytest

from rosterlake.model import BIGINT, STRING, schema
from rosterlake.operators.effects import fit_kit_size_model
from rosterlake.operators.imputation import compute_holdout_accuracy, impute_categories
from rosterlake.queries import reports
from tests.support import to_multiset, catalogue, make_df

KIT_SCHEMA = schema(
    tier=STRING,
    category=STRING,
    power_count=BIGINT,
    gadget_count=BIGINT,
    total_abilities=BIGINT,
)
EFFECT_KEYWORDS = [
    ["heals", "revives", "bandages", "wounded", "allies", "soothes"],
    ["burns", "ignites", "scorches", "flames", "embers", "ashes"],
    ["dashes", "sprints", "leaps", "swift", "outruns", "speed"],
]


def test_every_entity_gets_prediction_from_training_labels(spark, as_if_large):
    categories = {1: "mender", 2: "Tank", 3: "tänk ", 5: "Mender", 10: "Solo"}
    categories |= {6: " ", 7: "UNKNOWN", 8: None}
    descriptions = {
        1: "Heals us.",
        2: "Blocks.",
        5: "<b>HEALS</b>",
        6: "x " * 9000 + "heals",
        7: None,
    }
    tables = catalogue(
        spark,
        entities=[(key, "Ada", None, category) for key, category in categories.items()],
        powers=[(key, key, "P", text) for key, text in descriptions.items()],
        gadgets=[
            (1, 1, "G", "Heals."),
            (2, 3, "G", "Blocks blows."),
            (3, 99, "G", "No owner."),
        ],
    )
    assert to_multiset(impute_categories(tables)) == to_multiset(
        [
            (1, "train", "Mender", "Mender"),
            (2, "train", "Tank", "Tank"),
            (3, "train", "Tank", "Tank"),
            (5, "test", "Mender", "Mender"),
            (6, "unlabelled", None, "Mender"),
            (7, "unlabelled", None, "Tank"),
            (8, "unlabelled", None, "Tank"),
            (10, "test", "Solo", "Tank"),
        ]
    )


@pytest.mark.parametrize(
    ("entity_id", "split", "predicted"), [(5, "test", None), (4, "train", "Tank")]
)
def test_predictions_without_any_text(spark, entity_id, split, predicted):
    tables = catalogue(spark, entities=[(entity_id, "Ada", None, "Tank")])
    assert to_multiset(impute_categories(tables)) == to_multiset(
        [(entity_id, split, "Tank", predicted)]
    )


def test_classifier_supports_more_than_ten_thousand_categories(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=4)]
    labelled_ids = [
        (5 * index + offset, word)
        for index, word in enumerate(words)
        for offset in (0, 1)
    ]
    tables = catalogue(
        spark,
        entities=[(key, "Ada", None, word) for key, word in labelled_ids],
        powers=[(key, key, "P", f"{word} {word[:3]}") for key, word in labelled_ids],
    )
    report = compute_holdout_accuracy(impute_categories(tables)).first()
    assert (report.test_entities, report.accuracy) == (len(words), 1)


def assert_matches_least_squares(cells):
    labels = sorted(
        {(name, cell[name]) for cell in cells for name in ("tier", "category")}
    )
    design_matrix = np.array(
        [[cell[name] == value for name, value in labels] for cell in cells], float
    )
    weights = np.sqrt([cell.entity_count for cell in cells])
    observed = np.array([cell.observed for cell in cells])
    coefficients = np.linalg.lstsq(
        design_matrix * weights[:, None], observed * weights
    )[0]
    assert [cell.expected for cell in cells] == pytest.approx(
        design_matrix @ coefficients, abs=5.1e-5
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_kit_size_model_matches_least_squares_fit_of_heatmap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = reports.kit_size_model(spark, data_dir).collect()
    means = {
        row[:2]: row.avg_abilities
        for row in reports.avg_abilities(spark, data_dir).collect()
    }
    assert {cell[:2]: cell.observed for cell in cells} == pytest.approx(
        means, abs=5.1e-5
    )
    assert_matches_least_squares(cells)


def test_kit_size_model_handles_sparsely_connected_and_disconnected_cells(spark):
    rng = Random(1)
    pairs = [(n, n + offset) for n in range(60) for offset in range(3)] + [
        (100, 100),
        (101, 101),
    ]
    sizes = [
        (t, c, rng.randrange(9)) for t, c in pairs for _ in range(rng.choice([1, 40]))
    ]
    kits_df = make_df(
        spark, KIT_SCHEMA, [(f"t{t}", f"c{c}", size, 0, size) for t, c, size in sizes]
    )
    assert_matches_least_squares(fit_kit_size_model(kits_df).collect())
    assert fit_kit_size_model(kits_df.limit(0)).isEmpty()


def test_kit_size_model_with_zero_iterations_converges_only_for_empty_kits(spark):
    empty_kit_df, nonempty_kit_df = (
        make_df(spark, KIT_SCHEMA, [("Epic", "Tank", size, 0, size)]) for size in (0, 2)
    )
    assert to_multiset(
        fit_kit_size_model(empty_kit_df, steps_per_label=0)
    ) == to_multiset([("Epic", "Tank", 1, 0, 0)])
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_kit_size_model(nonempty_kit_df, steps_per_label=0)
