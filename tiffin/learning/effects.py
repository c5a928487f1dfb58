"""Ridge regression for additive categorical effects, with the coefficients stored in a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.errors import ConvergenceError
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize

# Exceeding this limit raises ConvergenceError rather than returning an unconverged fit.
MAX_STEPS = 1_000


def fit_effects(
    cells: DataFrame, factors: Sequence[str], penalty: float, tolerance: float
) -> DataFrame:
    """Fit one ``effect`` per ``factor`` and ``level``, minimising squared error plus ``penalty`` times squared effects.

    ``cells`` has one row per pair of levels of the two ``factors``, with the number of observations
    as ``weight`` and the sum of their targets as ``target``.

    The normal equations are solved by conjugate gradients with a diagonal preconditioner. Each iteration
    runs one join and one aggregation, then materializes the result. The system is diagonally dominant by
    a margin of ``penalty``, so each effect's error is bounded by the maximum absolute residual divided
    by ``penalty``. Iteration stops once this bound is within ``tolerance``.
    """
    left_node, right_node = (
        f"struct('{factor}' AS factor, string({factor}) AS level)" for factor in factors
    )
    edges = cells.selectExpr(
        "weight",
        "target",
        f"stack(2, {left_node}, {right_node}, {right_node}, {left_node}) AS (node, neighbour)",
    )
    state = summarize(
        edges,
        ["node"],
        diagonal=f"sum(weight) + {penalty}D",
        residual="double(sum(target))",
    )
    state = state.selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    for _ in range(MAX_STEPS):
        neighbour_directions = lookup_join(
            edges,
            state.selectExpr("node AS neighbour", "direction"),
            ["neighbour"],
            "inner",
        )
        state = materialize(
            summarize(
                state.selectExpr("*", "diagonal * direction AS image").unionByName(
                    neighbour_directions.selectExpr(
                        "node", "weight * direction AS image"
                    ),
                    allowMissingColumns=True,
                ),
                ["node"],
                **{
                    column: f"sum({column})"
                    for column in (
                        "diagonal",
                        "residual",
                        "effect",
                        "direction",
                        "image",
                    )
                },
            ),
            "effects",
        )
        max_residual, residual_norm_sq, curvature, cross_term, image_norm_sq = (
            state.selectExpr(
                "coalesce(max(abs(residual)), 0)",
                "sum(residual * residual / diagonal)",
                "sum(direction * image)",
                "sum(residual * image / diagonal)",
                "sum(image * image / diagonal)",
            ).first()
        )
        if max_residual <= tolerance * penalty:
            return state.selectExpr("node.*", "effect")
        step_size = residual_norm_sq / curvature
        next_norm_sq = max(
            residual_norm_sq
            - 2 * step_size * cross_term
            + step_size * step_size * image_norm_sq,
            0,
        )
        state = state.selectExpr(
            "node",
            "diagonal",
            f"residual - {step_size!r}D * image AS residual",
            f"effect + {step_size!r}D * direction AS effect",
            f"(residual - {step_size!r}D * image) / diagonal + {next_norm_sq / residual_norm_sq!r}D * direction AS direction",
        )
    raise ConvergenceError(
        f"effects of {' and '.join(factors)} did not settle in {MAX_STEPS} steps"
    )
