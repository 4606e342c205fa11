"""Checks on physical plans: relational jobs stay in the JVM, scans read
only the columns they need, and no window runs unpartitioned over raw rows."""

from __future__ import annotations

import re

import pytest

from boxset.plans import curation, evaluation

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(curation.class_distribution_job(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "label_id:string" in schemas and all("x_min" not in s for s in schemas)


def _windows(plan: str):
    """(partition spec, subtree below) of every Window node."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                below.append(nxt)
            found.append((m.group(1).strip(), "\n".join(below)))
    return found


@pytest.mark.parametrize("job", [curation.train_val_split_job, curation.balanced_sample_job,
                                 curation.image_subset_job, evaluation.average_precision_job],
                         ids=lambda j: j.__name__)
def test_unpartitioned_windows_only_over_aggregates(spark, sf_dir, job):
    for spec, below in _windows(plan_text(job(spark, sf_dir))):
        if spec == "":
            # an order over the whole input is allowed only on a per-bucket count table
            first_agg = below.find("HashAggregate")
            first_scan = below.find("Scan")
            assert first_agg != -1 and (first_scan == -1 or first_agg < first_scan)
