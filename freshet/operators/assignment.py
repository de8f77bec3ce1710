"""Greedy assignment of items to agents who choose in turn (serial dictatorship).

Each choice depends on all earlier ones, but they need not be computed sequentially. If every item
prefers the earlier agent, deferred acceptance (Gale and Shapley, 1962) gives the same result
regardless of proposal order. So blocks of agents choose in parallel, each item goes to the earliest
agent that chose it, and the blocks are rerun without the rejected candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.operators.keys import keep_first
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

TURNS_PER_BLOCK = 32


def _pick_in_blocks(
    wishes: DataFrame, turn: str, item: str, preference: str, block_turns: int
) -> DataFrame:
    """Assign items greedily within each block of turns, ignoring conflicts between blocks."""
    fields = ", ".join(
        [turn, preference, item, *wishes.drop(turn, preference, item).columns]
    )
    has_conflict = (
        f"exists(granted, g -> g.{turn} = wish.{turn} OR g.{item} = wish.{item})"
    )
    merge_fn = (
        f"(granted, wish) -> IF({has_conflict}, granted, concat(array(wish), granted))"
    )
    return (
        wishes.groupBy(expr(f"floor({turn} / {block_turns:d})"))
        .agg(expr(f"sort_array(collect_list(struct({fields}))) AS queue"))
        .selectExpr(f"inline(aggregate(queue, slice(queue, 1, 0), {merge_fn}))")
    )


def assign_greedily(
    wishes: DataFrame,
    turn: str,
    item: str,
    preference: str,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Assign each agent, in ascending ``turn`` order, its most preferred available item.

    Each row of ``wishes`` is a candidate with an agent's integer ``turn``, an ``item`` and a
    ``preference``. The lowest preference wins, with ties going to the smaller item. Returns the
    assigned rows. Rows with a null turn or item are never assigned, and duplicates at most once.

    No group holds more than the candidates of ``block_turns`` agents, however contested an item is.
    Conflicts within a block need no extra pass. A chain of reassignments takes one more pass each
    time it crosses a block boundary.
    """
    wishes = checkpoint(wishes.dropna(subset=[turn, item]))
    candidates = wishes
    while True:
        proposals = _pick_in_blocks(candidates, turn, item, preference, block_turns)
        assignments, stats = checkpoint_with_tally(
            keep_first(proposals, [item], [turn], count_as="_claims"),
            items="count(*)",
            contested="count_if(_claims > 1)",
        )
        if not stats["contested"]:
            return assignments.select(*wishes.columns)
        # An item is only ever reassigned to an earlier agent, so only its current assignee matters.
        assignees = broadcast_if_few_rows(
            assignments.selectExpr(item, f"{turn} AS _holder"), stats["items"]
        )
        candidates = (
            wishes.join(assignees, item, "left")
            .filter(f"_holder IS NULL OR {turn} <= _holder")
            .drop("_holder")
        )
