"""Absorption probabilities of a Markov chain, with no limit on the number of steps.

The probabilities solve a linear system with one unknown per state. States are partitioned into blocks of bounded size,
and in a block Jacobi iteration each task solves its block exactly, given values for the other blocks. Block Jacobi
alone converges slowly when walks are long, so it is accelerated with GMRES (Saad and Schultz, 1986), which finds the
best linear combination of all earlier iterates. The basis vectors stay in Spark, one row per state; only their inner
products are collected to the driver.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.funnel import ranking_order
from shoptally.operators.joins import join_lookup
from shoptally.operators.ranking import rank_all
from shoptally.scratch import checkpoint, stage

STATES_PER_BLOCK = 1024
MIN_BLOCKS = 4
ITERATIONS_PER_CYCLE = 60
# Convergence threshold on the root mean square change from one more iteration.
TOLERANCE = 1e-13

_ROUNDING_TOLERANCE = 1e-14
_VECTOR_SCHEMA = "number bigint, chance double, basis array<double>, image double"


def compute_absorption_probabilities(
    transitions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return each ``state`` with its total ``weight`` and its probability of ending in success, ``chance``.

    ``transitions`` has ``state``, ``next_state``, ``weight`` and ``wins``. A null ``next_state`` marks an
    absorbing transition, and ``wins`` says whether it is a success. Every state must be able to reach an
    absorbing transition. The probability is exactly 0 where no success is reachable.
    """
    transitions = checkpoint(transitions)
    weights = transitions.groupBy("state").agg(F.sum("weight").alias("weight"))
    # Put the highest-weight states in the same block, so most transitions are resolved within one iteration.
    states = stage(
        rank_all(weights, [], ranking_order("weight", then="state"), "number"), "states"
    )
    state_count = states.count()
    state_ids = states.select("state", "number")
    indexed = join_lookup(
        join_lookup(transitions, state_ids, ["state"]),
        state_ids.toDF("next_state", "next_number"),
        ["next_state"],
    )
    matrix = _BlockTransitionMatrix(
        indexed, min(states_per_block, max(math.ceil(state_count / MIN_BLOCKS), 1))
    )

    probabilities = _solve(
        matrix,
        states.select("number", F.lit(0.0).alias("chance")),
        TOLERANCE * math.sqrt(state_count),
    )
    clamped = F.least(F.greatest("chance", F.lit(0.0)), F.lit(1.0))
    return states.join(probabilities, "number").select(
        "state", "weight", F.abs(clamped).alias("chance")
    )


class _BlockTransitionMatrix:
    def __init__(self, transitions: DataFrame, size: int):
        self._size = size
        # Transitions that leave the block get target 0, so they aggregate into one row per state.
        target = F.when(
            self._block("next_number") == self._block("number"), F.col("next_number")
        ).otherwise(0)
        self._moves = stage(
            transitions.select(
                "number", "next_number", target.alias("target"), "weight", "wins"
            ),
            "moves",
        )

    def solve_each(self, vectors: DataFrame, reward: float) -> DataFrame:
        """Run one block Jacobi iteration, returning as ``image`` the expected value of a walk on leaving its block.

        The exit value is the last ``basis`` vector at the destination state, or ``reward`` if the walk ends in success.
        """
        next_values = vectors.select(
            F.col("number").alias("next_number"),
            F.element_at("basis", -1).alias("value"),
        )
        exit_value = F.when(
            F.isnull("next_number"), F.col("wins").cast("double") * reward
        ).otherwise(F.col("value"))
        weight = F.col("weight")
        exits = (
            join_lookup(self._moves.where("target = 0"), next_values, ["next_number"])
            .groupBy("number", "target")
            .agg(
                F.sum(weight).alias("weight"), F.sum(weight * exit_value).alias("gain")
            )
        )
        internal = self._moves.where("target > 0").select(
            "number", "target", weight, F.lit(0.0).alias("gain")
        )
        vectors_by_block, transitions_by_block = (
            df.withColumn("block", self._block("number")).groupBy("block")
            for df in (vectors, exits.union(internal))
        )
        return stage(
            vectors_by_block.cogroup(transitions_by_block).applyInPandas(
                _block_solver(), _VECTOR_SCHEMA
            ),
            "chances",
        )

    def _block(self, number: str) -> Column:
        return F.floor((F.col(number) - 1) / self._size)


def _solve(
    matrix: _BlockTransitionMatrix, probabilities: DataFrame, tolerance: float
) -> DataFrame:
    """Run restarted GMRES until the residual is within ``tolerance`` or only rounding error remains."""
    max_iterations = ITERATIONS_PER_CYCLE
    converged = False
    previous_norm = math.inf
    while True:
        vectors = matrix.solve_each(
            probabilities.withColumn("basis", F.array("chance")), reward=1.0
        )
        residual = F.col("image") - F.col("chance")
        residual_norm = math.sqrt(
            vectors.agg(F.sum(residual * residual)).first()[0] or 0.0
        )
        stalled = residual_norm > previous_norm / 2
        if residual_norm <= tolerance or (stalled and converged):
            return vectors.select("number", F.col("image").alias("chance"))
        max_iterations = max_iterations * (2 if stalled else 1)
        previous_norm = residual_norm
        initial_vectors = vectors.withColumn("basis", F.array(residual / residual_norm))
        probabilities, converged = _run_gmres_cycle(
            matrix, initial_vectors, residual_norm, max_iterations, tolerance / 2
        )


def _run_gmres_cycle(
    matrix: _BlockTransitionMatrix,
    vectors: DataFrame,
    residual_norm: float,
    max_iterations: int,
    tolerance: float,
) -> tuple[DataFrame, bool]:
    """Run up to ``max_iterations`` GMRES steps and return the updated probabilities and whether they converged."""
    gram = np.zeros((max_iterations, max_iterations))
    hessenberg = np.zeros((max_iterations + 1, max_iterations))
    for size in range(1, max_iterations + 1):
        solved = matrix.solve_each(vectors, reward=0.0)
        basis_products, image_products = _inner_products(solved)
        gram[size - 1, :size] = gram[:size, size - 1] = basis_products[:-1]
        # Project using the computed Gram matrix, since the basis is orthogonal only up to rounding error.
        projection = np.linalg.lstsq(gram[:size, :size], image_products[:-1])[0]
        squared_norm = image_products[-1] - projection @ image_products[:-1]
        orthogonal_norm = (
            math.sqrt(squared_norm)
            if squared_norm > _ROUNDING_TOLERANCE * image_products[-1]
            else 0.0
        )
        hessenberg[: size + 1, size - 1] = *projection, orthogonal_norm

        system = np.eye(size + 1, size) - hessenberg[: size + 1, :size]
        residual = residual_norm * np.eye(size + 1)[0]
        coefficients = np.linalg.lstsq(system, residual)[0]
        converged = (
            not orthogonal_norm
            or np.linalg.norm(system @ coefficients - residual) <= tolerance
        )
        if converged:
            break
        vectors = solved.withColumn(
            "basis",
            F.array_append(
                "basis",
                (F.col("image") - _linear_combination(projection)) / orthogonal_norm,
            ),
        )
    return (
        solved.select(
            "number",
            (F.col("chance") + _linear_combination(coefficients)).alias("chance"),
        ),
        converged,
    )


def _inner_products(vectors: DataFrame) -> np.ndarray:
    """Return the inner products of ``[*basis, image]`` with the last basis vector (row 0) and the image (row 1)."""
    last = F.element_at("basis", -1).alias("last")
    entries = vectors.select(
        last, "image", F.posexplode(F.array_append("basis", F.col("image")))
    )
    products = entries.groupBy("pos").agg(
        *(F.sum(F.col("col") * F.col(other)) for other in ("last", "image"))
    )
    return np.array(sorted(map(tuple, products.collect())))[:, 1:].T


def _linear_combination(coefficients: np.ndarray) -> Column:
    terms = F.zip_with(
        "basis",
        F.lit(coefficients.tolist()),
        lambda entry, coefficient: entry * coefficient,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _block_solver() -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return the function that solves one block. It is a closure so executors don't need this package installed."""

    def solve_block(states: pd.DataFrame, transitions: pd.DataFrame) -> pd.DataFrame:
        totals = (
            transitions.groupby("number")[["weight", "gain"]]
            .sum()
            .loc[states["number"]]
        )
        internal = transitions[transitions["target"] > 0]
        source = totals.index.get_indexer(internal["number"])
        target = totals.index.get_indexer(internal["target"])
        system = np.diag(totals["weight"].to_numpy(float))
        np.subtract.at(system, (source, target), internal["weight"].to_numpy(float))
        solution = np.linalg.solve(system, totals["gain"].to_numpy())

        can_reach_gain = totals["gain"].to_numpy() != 0
        while (frontier := can_reach_gain[target] & ~can_reach_gain[source]).any():
            can_reach_gain[source[frontier]] = True
        return states[["number", "chance", "basis"]].assign(
            image=np.where(can_reach_gain, solution, 0.0)
        )

    return solve_block
