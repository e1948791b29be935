"""Run detection (gaps and islands): maximal series of consecutive rows sharing a non-zero label."""

from pyspark.sql import functions as F

from twinclock.operators.ordered import OrderedGroups, previous_value, running_aggregate


def number_runs(
    groups: OrderedGroups, label_col: str, run_id_col: str, max_step: int | None = None
) -> OrderedGroups:
    """Filter to rows that belong to a run, and assign 1-based run ids within each group.

    A row labelled 0 ends the preceding run and is dropped. With ``max_step``, a run also ends
    where the gap in the leading order column exceeds that value.
    """
    folds = {"_last_label": previous_value(F.col(label_col))}
    continues_run = F.col(label_col) == F.col("_last_label")
    if max_step is not None:
        order_value = F.col(groups.order[0])
        folds["_last_clock"] = previous_value(order_value)
        continues_run &= order_value - F.col("_last_clock") <= max_step
    return (
        groups.scan(**folds)
        .where(F.col(label_col) != 0)
        .with_columns(_opens=F.when(continues_run, 0).otherwise(1))
        .drop(*folds)
        .scan(**{run_id_col: running_aggregate(F.sum, F.col("_opens"))})
        .drop("_opens")
    )
