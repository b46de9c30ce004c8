"""Model kit size as a tier effect plus a category effect to identify unbalanced heatmap cells.

The least-squares fit needs only each cell's entity count and total kit size. The normal equations
are always singular, so they are solved by conjugate gradients with a diagonal preconditioner, which
tolerates this. Each iteration is one Spark aggregation over the cells; only the model, one
coefficient per label, is held on the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, lit, row_number

from rosterlake.model import DIMENSIONS
from rosterlake.operators.balance import compute_cell_totals
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.labels import unpivot_dimensions
from rosterlake.sources.scratch import materialize, working_tables

# In exact arithmetic, the solver would converge within one iteration per label.
MAX_ITERATIONS_PER_LABEL = 10

# Convergence threshold for the squared residual, relative to its initial value.
_TOLERANCE = 1e-24


def _index_cells(kits_df: DataFrame) -> DataFrame:
    """Return cell totals with ``tier_no`` and ``category_no``, indices into the effects vector."""
    label_index = row_number().over(Window.orderBy("dimension", "label")) - 1
    with working_tables(kits_df.sparkSession, "cells") as checkpoint:
        cells_df = checkpoint(compute_cell_totals(kits_df))
        labels_df = checkpoint(
            unpivot_dimensions(cells_df).distinct().withColumn("number", label_index)
        )
        for dimension in DIMENSIONS:
            index_df = labels_df.filter(col("dimension") == dimension).select(
                "label", "number"
            )
            cells_df = SkewAwareLookup(
                index_df.toDF(dimension, f"{dimension}_no"), [dimension]
            ).join(cells_df)
        return materialize(cells_df, "cells")


def _sum_cell_effects(effects: np.ndarray) -> Column:
    """Return the sum of each cell's tier effect and category effect."""
    effects_col = from_json(lit(json.dumps(effects.tolist())), "array<double>")
    return effects_col[col("tier_no")] + effects_col[col("category_no")]


def _compute_marginal_sums(cells_df: DataFrame, value_col: Column) -> np.ndarray:
    """Sum ``value_col`` over the cells of each label, ordered by label index."""
    exploded_df = cells_df.withColumn(
        "number", explode(array("tier_no", "category_no"))
    )
    sums = exploded_df.groupBy("number").agg(F.sum(value_col)).collect()
    return np.array([total for _, total in sorted(sums)], float)


def _fit_effects(cells_df: DataFrame, steps_per_label: int) -> np.ndarray:
    weight = col("entity_count")
    diagonal = _compute_marginal_sums(cells_df, weight)
    residual = _compute_marginal_sums(cells_df, col("abilities"))
    effects = np.zeros_like(residual)
    direction = residual / diagonal
    error = residual @ direction
    remaining_steps = steps_per_label * len(effects)
    tolerance = error * _TOLERANCE
    while error > tolerance:
        if (remaining_steps := remaining_steps - 1) < 0:
            raise ArithmeticError(
                f"The kit size model did not converge: its error is {error:.3g}"
            )
        matvec = _compute_marginal_sums(cells_df, weight * _sum_cell_effects(direction))
        step_size = error / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return effects


def fit_kit_size_model(
    kits_df: DataFrame, steps_per_label: int = MAX_ITERATIONS_PER_LABEL
) -> DataFrame:
    """Return each cell's ``observed`` mean kit size and the size ``expected`` by the fitted model.

    Raises ``ArithmeticError`` if the fit does not converge.
    """
    cells_df = _index_cells(kits_df)
    fitted_df = cells_df.withColumn(
        "fitted", _sum_cell_effects(_fit_effects(cells_df, steps_per_label))
    )
    # Round to 8 decimals first so solver noise cannot make an exact tie round the wrong way.
    return fitted_df.selectExpr(
        "tier",
        "category",
        "entity_count",
        "abilities / entity_count AS observed",
        "round(round(fitted, 8), 4) AS expected",
    )
