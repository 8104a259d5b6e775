"""Compute settlement grades and payouts and write them to tables partitioned by cycle."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.operators import settlement
from fibregrade.operators.combine import union_by_name
from fibregrade.rules import DEFAULT_RULES, Cycle, Rules
from fibregrade.sources.outputs import OutputFolder

GRADES, PAYOUTS = "grades", "payouts"


def compute_cycle_settlement(
    tables: Mapping[str, DataFrame], cycle: Cycle, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each provider's grade and settlement outcome for one cycle."""
    fact_dfs = tables["snapshots"], tables["telemetry"], tables["complaints"]
    grades_df = settlement.compute_cycle_grades(*fact_dfs, cycle, rules)
    return settlement.settle(grades_df, tables["enrollments"], cycle, rules)


def settle_cycles(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    cycles: Collection[Cycle],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Publish the grades and payouts for the given cycles in a single release.

    Rerunning a cycle overwrites its partitions, preventing duplicate payouts. Others are unchanged.
    """
    cycle_ends = {str(cycle.end) for cycle in cycles}
    settlement_dfs = [
        compute_cycle_settlement(tables, cycle, rules).withColumn(
            "cycle_end", F.lit(cycle.end)
        )
        for cycle in dict.fromkeys(cycles)
    ]
    with output.publish() as draft:
        draft.replace_partitions(
            GRADES, union_by_name(*settlement_dfs), "cycle_end", cycle_ends
        )
        paid_df = draft.read(GRADES, cycle_ends).filter("paid")
        payouts_df = paid_df.select(*settlement.PAYOUT_COLUMNS, "cycle_end")
        draft.replace_partitions(PAYOUTS, payouts_df, "cycle_end", cycle_ends)
