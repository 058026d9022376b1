"""Exact expected rewards of an absorbing Markov chain of any size, computed by block state elimination.

Each iteration sorts the remaining states into blocks of bounded size, least connected first, and selects the
states with no neighbour in an earlier block. There are no transitions between selected states of different
blocks, so each block can be solved independently. The selected states are then eliminated by substitution.

An iteration eliminates the whole first block, and a constant fraction of a sparse chain. The number of iterations
does not depend on the time to absorption. The rewards are then recovered by back substitution.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, xxhash64

from cartpath.operators.joins import union_by_name
from cartpath.operators.ranking import add_row_number
from cartpath.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

STATES_PER_BLOCK = 256


def solve_absorbing_chain(
    transitions: DataFrame, rewards: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return the expected total reward from each `state` until absorption, using the column names of `rewards`.

    `rewards` has one row per `state` with its reward per visit. `transitions` has the probability (`chance`) of moving
    from `state` to `target`; the remainder is the absorption probability. Every state must be able to reach absorption.
    """
    reward_cols = rewards.columns[1:]
    n_states = count_if(col("target").isNull())
    with Workspace() as workspace:
        # A state's equation consists of its transitions plus a constant term (null target) that holds its rewards.
        terms, totals = workspace.write_with_totals(
            union_by_name((transitions, rewards)), n_states=n_states
        )
        eliminated = []
        while totals["n_states"]:
            selected = workspace.write(
                _select_independent_states(
                    terms, states_per_block, seed=len(eliminated)
                )
            )
            solved, solved_totals = workspace.write_with_totals(
                _eliminate_intra_block_transitions(terms, selected), n_states=n_states
            )
            eliminated.append(solved)
            if solved_totals == totals:
                break
            remaining = _substitute_solved_states(
                terms.join(selected, "state", "left_anti"), solved
            )
            previous, (terms, totals) = terms, workspace.write_with_totals(
                remaining, n_states=n_states
            )
            workspace.release(previous, selected)
        log.info("eliminated all states in %d passes", len(eliminated))

        solution = eliminated.pop() if eliminated else terms
        for solved in reversed(eliminated):
            previous, solution = solution, workspace.write(
                solution.unionByName(_substitute_solved_states(solved, solution))
            )
            workspace.release(previous, solved)
        return materialize(solution.select("state", *reward_cols))


def _select_independent_states(
    terms: DataFrame, states_per_block: int, seed: int
) -> DataFrame:
    """Return the `state` and `block` of each state with no transition to or from an earlier block."""
    endpoints = terms.select(
        posexplode(array("state", "target")).alias("end", "state")
    ).dropna()
    fill_in_cost = (count_if(col("end") == 0) * count_if(col("end") == 1)).alias(
        "n_bypasses"
    )
    states = (
        endpoints.groupBy("state")
        .agg(fill_in_cost)
        .withColumn("lot", xxhash64("state", lit(seed)))
    )
    ranked, _ = add_row_number(states, ("n_bypasses", "lot", "state"), "place")
    blocks = ranked.selectExpr("state", f"(place - 1) div {states_per_block} as block")
    transitions = terms.join(blocks, "state").join(
        blocks.toDF("target", "target_block"), "target"
    )
    deferred = transitions.filter("block != target_block").selectExpr(
        "if(block > target_block, state, target) as state"
    )
    return blocks.join(deferred.distinct(), "state", "left_anti")


def _eliminate_intra_block_transitions(
    terms: DataFrame, selected: DataFrame
) -> DataFrame:
    """Rewrite the equations of the selected states in terms of the unselected states only."""

    def compute_expected_visits(block: pa.Table) -> pa.Table:
        states = block["state"].unique()
        state_index = {state: i for i, state in enumerate(states.to_pylist())}
        visits = np.zeros((len(states), len(states)))
        for transition in (
            block.select(["state", "target", "chance"]).drop_null().to_pylist()
        ):
            visits[
                state_index[transition["state"]], state_index[transition["target"]]
            ] += transition["chance"]
        # Allowing one more intermediate state at a time only adds to entries, so unreachable ones stay exactly 0.
        for pivot in range(len(states)):
            visits += np.outer(visits[:, pivot], visits[pivot]) / (
                1 - visits[pivot, pivot]
            )
        visits += np.eye(len(states))
        src, dst = np.nonzero(visits)
        return pa.table(
            {
                "state": states.take(src),
                "target": states.take(dst),
                "chance": visits[src, dst],
            }
        )

    selected_targets = selected.selectExpr("state as target", "true as is_inner")
    selected_terms = terms.join(selected, "state").join(
        selected_targets, "target", "left"
    )
    blocks = selected_terms.filter("is_inner or target is null").groupBy("block")
    visits = blocks.applyInArrow(
        compute_expected_visits,
        terms.select("state", "target", "chance").schema.toNullable(),
    )
    return _sum_terms(
        _expand_transitions(
            visits, selected_terms.filter("is_inner is null").select(*terms.columns)
        )
    )


def _substitute_solved_states(terms: DataFrame, solved: DataFrame) -> DataFrame:
    """Replace each transition to a solved state with that state's equation."""
    unchanged = terms.join(
        solved.filter("target is null").selectExpr("state as target"),
        "target",
        "left_anti",
    )
    return _sum_terms(_expand_transitions(terms, solved).unionByName(unchanged))


def _expand_transitions(transitions: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign the terms of each transition's target to its source state, weighted by the transition probability."""
    first_hop = transitions.selectExpr(
        "state as start", "target as state", "chance as weight"
    )
    weighted = ((col("weight") * col(name)).alias(name) for name in terms.columns[2:])
    return first_hop.join(terms, "state").select(
        col("start").alias("state"), "target", *weighted
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("state", "target").agg(
        *(F.sum(name).alias(name) for name in terms.columns[2:])
    )
