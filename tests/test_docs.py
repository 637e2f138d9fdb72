"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from cohortrisk.plans.catalog import QUERIES

ROOT = Path(__file__).resolve().parents[1]


def test_every_query_is_listed_with_its_summary():
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*?) \|", text[text.index("\n## ") :], re.M)
    )
    assert documented_queries == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }


def test_readme_example_runs(spark, small_dir, capsys):
    text = (ROOT / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", text, re.S)
    exec(example, {"spark": spark, "data_dir": small_dir})
    stdout = capsys.readouterr().out
    assert all(column in stdout for column in ("risk_percentage", "message", "auc_pct"))
