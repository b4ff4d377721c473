"""Exact medians of many columns in a few wide aggregates.

The first pass builds one quantile sketch per column and reads from it a narrow
bracket around the median.  The second counts the values outside the bracket and
lists those inside, which gives the exact median.  Where a bracket still holds
too many values to list, it is narrowed by another sketch first.  Rows are never
multiplied or shuffled: every pass is one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from lossrank.functions.columns import col_of, nan_to_null

# Accuracy parameter of the sketches, and how far around the wanted rank, as a share of all
# ranks, a bracket reaches: well over the error of a sketch of this size.
SKETCH_SIZE = 4096
MARGIN = 0.003
# Steps between the ranks inside a bracket at which its next, narrower ends may lie.
STEPS = 256
# A bracket expected to hold at most this many values is listed.
LISTED = 10_000


def _quantiles(sketch: str, shares: list[float]) -> str:
    """SQL for the values at these shares of a sketch's ranks; NULL for a sketch without values."""
    at = ", ".join(f"{share!r}D" for share in shares)
    return f"CASE WHEN kll_sketch_get_n_double({sketch}) > 0 THEN kll_sketch_get_quantile_double({sketch}, array({at})) END"


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Median of each column's values (booleans as 0/1), NULL and NaN left out.

    It is the mean of the two middle values when their count is even.  Columns
    without values are absent from the result.
    """
    if not columns:
        return {}
    values = df.select(*[nan_to_null(col_of(c)).alias(f"v{i}") for i, c in enumerate(columns)])
    sketches = values.selectExpr(*[f"count(v{i}) n{i}" for i in range(len(columns))],
                                 *[f"kll_sketch_agg_double(v{i}, {SKETCH_SIZE}) s{i}" for i in range(len(columns))])
    row = sketches.selectExpr(*[f"n{i}" for i in range(len(columns))],
                              *[_quantiles(f"s{i}", [0.5 - MARGIN, 0.5 + MARGIN]) + f" q{i}" for i in range(len(columns))]).first()
    counts = {i: row[f"n{i}"] for i in range(len(columns))}
    # Per column the bracket's ends and the number of values expected inside.
    brackets = {i: (*row[f"q{i}"], 2 * MARGIN * n) for i, n in counts.items() if n}
    medians: dict[int, float] = {}
    while brackets:
        row = _look_inside(values, brackets)
        rest = {}
        for i, bracket in brackets.items():
            medians[i], rest[i] = _median_or_bracket(row, i, counts[i], bracket)
        brackets = {i: bracket for i, bracket in rest.items() if bracket}
    return {c: medians[i] for i, c in enumerate(columns) if i in medians}


def _look_inside(values: DataFrame, brackets: dict[int, tuple]) -> Row:
    """One pass that counts each column's values around its bracket and lists or sketches those inside."""
    counted, found = [], []
    for i, (low, high, expected) in brackets.items():
        low, high = f"double('{low!r}')", f"double('{high!r}')"
        inside = f"CASE WHEN v{i} > {low} AND v{i} < {high} THEN v{i} END"
        counted += [f"count_if(v{i} < {low}) below{i}", f"count_if(v{i} = {low}) low{i}", f"count({inside}) inside{i}",
                    f"count_if(v{i} = {high} AND v{i} > {low}) high{i}", f"min({inside}) first{i}", f"max({inside}) last{i}"]
        if expected <= LISTED:
            counted.append(f"collect_list({inside}) s{i}")
            found.append(f"sort_array(s{i}) found{i}")
        else:
            counted.append(f"kll_sketch_agg_double({inside}, {SKETCH_SIZE}) s{i}")
            found.append(_quantiles(f"s{i}", [step / STEPS for step in range(STEPS + 1)]) + f" found{i}")
    return values.selectExpr(*counted).selectExpr("*", *found).drop(*[f"s{i}" for i in brackets]).first()


def _median_or_bracket(row: Row, i: int, n: int, bracket: tuple) -> tuple[float | None, tuple | None]:
    """What a pass tells of a column's two middle values: their mean, or else a better bracket for them."""
    low, high, expected = bracket
    at_low, inside, at_high, found = (row[f"{name}{i}"] for name in ("low", "inside", "high", "found"))
    middle = []
    for rank in ((n - 1) // 2, n // 2):
        inner = rank - row[f"below{i}"] - at_low
        if -at_low <= inner < 0:
            middle.append(low)
        elif 0 <= inner < inside and expected <= LISTED:
            middle.append(found[inner])
        elif inside and inner in (0, inside - 1):
            middle.append(row[f"last{i}"] if inner else row[f"first{i}"])
        elif inside <= inner < inside + at_high:
            middle.append(high)
    if len(middle) == 2:
        return (middle[0] if middle[0] == middle[1] else middle[0] / 2 + middle[1] / 2), None
    # A sketch may be further off than its usual error; then all values on that side are searched.
    if inner < 0:
        return None, (float("-inf"), low, n)
    if inner >= inside + at_high:
        return None, (high, float("inf"), n)
    step = int(inner / inside * STEPS)
    return None, (found[max(0, step - 1)], found[min(STEPS, step + 2)], 3 * inside / STEPS)
