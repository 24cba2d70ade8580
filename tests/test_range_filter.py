"""Check that a scan filter over many ranges needs only a few comparisons per row."""

import re

from lexloom.operators import pruning
from tests.support import local_table


def test_range_filter_limits_comparisons_and_handles_nested_ranges(spark, monkeypatch):
    ranges = [*((10 * n, 10 * n + 3) for n in range(100)), (205, 266)]
    monkeypatch.setattr(pruning.F, "expr", str)
    condition = pruning.range_filter(
        local_table(spark, ranges, "low long, high long"), "low", "high", "key"
    )
    # Evaluate in Python to count key reads; it short-circuits `and` and `or` the same way Spark does.
    predicate = compile(
        re.sub(r"(\d)L", r"\1", condition).lower().replace("`key`", "read()"),
        "condition",
        "eval",
    )
    for key in range(-5, 1005):
        reads = []
        passes_filter = eval(predicate, {"read": lambda: reads.append(key) or key})
        assert passes_filter == any(low <= key <= high for low, high in ranges)
        assert len(reads) <= 16
