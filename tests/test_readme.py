"""Check that the README example works as written."""

import re
from pathlib import Path


def test_getting_started(spark, folder):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark}
    exec(
        example.replace("my-index", folder).replace("spark = build_session()", ""),
        namespace,
    )
    assert [(row.qid, row.doc_id) for row in namespace["run"].collect()] == [("q1", 1)]
